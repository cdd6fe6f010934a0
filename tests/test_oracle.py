"""Every query with a DuckDB statement of its result, compared on real folders.

The statements sit beside the queries as ``<NAME>_SQL`` constants; DuckDB runs
them over views named like the tables.  Folders: the smallest scale and the
folder of odd rows (nulls, repeated rows, repeated keys).
"""

import os

import pytest

import oracle
from tidewater.plans import  text, weblog


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_yearly_lists_match_sql(spark, test_data_dir, folder):
    path = os.path.join(test_data_dir, folder)
    lists = weblog.yearly_top_lists(spark, path).collect()
    got = [(r["year"], name, i, *entry) for r in lists for name in r.asDict() if name != "year" for i, entry in enumerate(r[name], 1)]
    _, want = oracle.duckdb_rows(weblog.YEARLY_TOP_ROWS_SQL, path)
    assert oracle.rows(got) == oracle.rows(want)
