"""CSV files that each name their columns in a header line, read without declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_text

# Types from narrow to wide.  Each has a bit that is set for the values it holds unchanged.
TYPES = ["int", "bigint", "double", "date", "string"]
# Whole numbers beyond this are not all exact as doubles.
EXACT_DOUBLE = 2**53
# Stands for a quoted empty text, which the reader would otherwise take for a missing value.
EMPTY_TEXT = "\ue000"


def rows_by_header(spark: SparkSession, path: str, columns: int, partition_schema: str = "", escape: str = "\\") -> DataFrame:
    """``(file, header, values)`` for every line but headers of the CSV files under ``path``.

    ``header`` and ``values`` are arrays of ``columns`` texts; missing ones are
    null.  ``partition_schema`` names columns taken from folder names; they are
    added.  ``escape`` stands before a quote within a quoted value.
    """
    fields = [f"_{i}" for i in range(columns)]
    schema = ", ".join([*(f"{f} string" for f in fields), *filter(None, [partition_schema])])
    lines = spark.read.schema(schema).option("emptyValue", EMPTY_TEXT).option("escape", escape).csv(path)
    rows = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.array(*[F.when(F.col(f) == EMPTY_TEXT, "").otherwise(F.col(f)) for f in fields]).alias("values"),
        *lines.columns[columns:],
    )
    headers = (
        rows.filter("start = 0")
        .withColumn("at", F.monotonically_increasing_id())
        .groupBy("file")
        .agg(F.min_by("values", "at").alias("header"))
    )
    return rows.drop("start").join(headers, "file").filter(~F.col("values").eqNullSafe(F.col("header")))


def value_of(name: str) -> Column:
    """The value under ``name`` in a row of :func:`rows_by_header`; null if the file has no such column."""
    return F.get("values", (F.array_position("header", F.lit(name)) - 1).cast("int"))


def holding_types(value: Column) -> Column:
    """The bits of all :data:`TYPES` that hold the text ``value`` unchanged, null for null.

    Signs, blanks and zeros that a number would lose make a text, as in ``007``.
    """
    whole = value.rlike(r"^(0|-?[1-9]\d*)$")
    long = F.when(whole, value.try_cast("bigint"))
    real = value.rlike(r"^(-?(0|[1-9]\d*)(\.\d+([eE][+-]?\d+)?|[eE][+-]?\d+)|NaN|-?Infinity)$")
    held = [
        F.when(whole, value.try_cast("int")).isNotNull(),
        long.isNotNull(),
        real | F.coalesce(long.between(-EXACT_DOUBLE, EXACT_DOUBLE), F.lit(False)),
        value.rlike(r"^\d{4}-\d\d-\d\d$") & value.try_cast("date").isNotNull(),
        F.lit(True),
    ]
    bits = sum((F.when(fits, 1 << i).otherwise(0) for i, fits in enumerate(held)), F.lit(0))
    return F.when(value.isNotNull(), bits)


def read_untyped_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All rows of the header CSV files under ``path`` as one typed table, and a report on its columns.

    Files may have different columns in any order; a column missing in a file
    is null for its rows.  A column gets the first of :data:`TYPES` that holds
    every one of its values in all files, found in one pass over them; without
    values it is ``string``.  An empty field is null, ``""`` an empty text, and a
    quote within a quoted value is doubled.

    The report has a row ``(name, type, filled)`` per column, ``filled`` being
    its number of values.  Columns are ordered by name.
    """
    first_lines = (
        read_text(spark, path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
        .filter("start = 0")
        .withColumn("at", F.monotonically_increasing_id())
        .groupBy("file")
        .agg(F.min_by("value", "at").alias("header"))
    )
    width = first_lines.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    rows = rows_by_header(spark, path, width, escape='"')
    # The names of columns: as many as the files' headers hold.
    names = sorted(r[0] for r in rows.select(F.explode("header").alias("name")).distinct().filter("name is not null").collect())
    checks = [c for name in names for c in (F.bit_and(holding_types(value_of(name))), F.count(value_of(name)))]
    found = rows.agg(F.count(F.lit(1)), *checks).first()[1:]
    types = {name: _first_type(found[2 * i]) for i, name in enumerate(names)}
    report = [(name, types[name], found[2 * i + 1]) for i, name in enumerate(names)]
    table = rows.select(*[value_of(name).cast(kind).alias(name) for name, kind in types.items()])
    return table, spark.createDataFrame(report, "name string, type string, filled long")


def _first_type(bits: int | None) -> str:
    return "string" if bits is None else next(kind for i, kind in enumerate(TYPES) if bits >> i & 1)
