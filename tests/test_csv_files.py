"""Types found for CSV files whose columns nobody declared."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.sources.csv_files import TYPES, holding_types, read_untyped_csv

NARROWEST = {
    "7": "int", "0": "int", "-12": "int", "2147483647": "int", "2147483648": "bigint", "-9223372036854775808": "bigint",
    "1.0": "double", "78.61": "double", "1.5E-7": "double", "2e5": "double", "NaN": "double", "-Infinity": "double",
    "2024-02-29": "date", "2023-02-29": "string", "2024-2-9": "string", "2024-02-29 10:00": "string",
    "": "string", "007": "string", "-0": "string", "+5": "string", " 5": "string", "5 ": "string", "1,5": "string",
    "1f": "string", "01.5": "string", ".5": "string", "0x1F": "string", "true": "string", "9223372036854775808": "string",
}


def test_narrowest_type_of_single_values(spark):
    rows = spark.createDataFrame([(v,) for v in [*NARROWEST, None]], "v string").select("v", holding_types(F.col("v")).alias("t"))
    got = {r["v"]: None if r["t"] is None else next(k for i, k in enumerate(TYPES) if r["t"] >> i & 1) for r in rows.collect()}
    assert got == {**NARROWEST, None: None}


@pytest.fixture()
def files(scratch):
    # Made-up exports: other columns, orders and types in each file.
    texts = {
        "a": 'id,day,price,code,none\n1,2024-01-01,5,007,\n2,,6.5,"",\n2,,6.5,"",\n',
        "b": 'price,id,big,name\n1.0E3,3000000000,9007199254740993,"Smith, ""J"""\n',
        "c": 'big,day\n1.5,2024-12-31\n',
        "d": 'id,day\n',
    }
    for name, text in texts.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w") as out:
            out.write(text)
    return scratch


def test_mixed_files_load_with_the_types_that_hold_all_values(spark, files):
    table, report = read_untyped_csv(spark, files)
    found = {r["name"]: (r["type"], r["filled"]) for r in report.collect()}
    assert found == {
        "id": ("bigint", 4), "day": ("date", 2), "price": ("double", 4), "code": ("string", 3), "none": ("string", 0),
        # One value is no exact double, another no whole number.
        "big": ("string", 2), "name": ("string", 1),
    }
    rows = {tuple(r[c] for c in ("id", "day", "price", "code", "big", "name")) for r in table.collect()}
    assert table.count() == 5 and rows == {
        (1, dt.date(2024, 1, 1), 5.0, "007", None, None),
        (2, None, 6.5, "", None, None),
        (3000000000, None, 1000.0, None, "9007199254740993", 'Smith, "J"'),
        (None, dt.date(2024, 12, 31), None, None, "1.5", None),
    }
