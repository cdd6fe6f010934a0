"""Plan shape: no Python evaluation, filters and projections reach the scan."""

import os

import pytest

from tidewater.plans import graph, quotes, text, weblog

BATCH_QUERIES = [
    (m, n)
    for m in (weblog, text, quotes, graph)
    for n in dir(m)
    if hasattr(m, f"{n.upper()}_SQL") and callable(getattr(m, n)) and not n.startswith("_")
    and n not in ("write_requests_by_month", "stop_words", "stop_words_by_vocabulary",
                  "remove_stop_words", "five_letter_word_ranking", "time_on_site_ranking",
                  "connected_components", "component_sizes")
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_no_python_in_plan(spark, test_data_dir, module, name):
    df = getattr(module, name)(spark, os.path.join(test_data_dir, "sf0.001"))
    plan = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_price_scan_prunes_columns(spark, test_data_dir):
    df = quotes.average_close(spark, os.path.join(test_data_dir, "sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<Symbol:string,Close:double>" in plan


def test_top_k_per_group_uses_partial_limit(spark, test_data_dir):
    df = weblog.top_images_per_year(spark, os.path.join(test_data_dir, "sf0.001"))
    df._jdf.queryExecution().executedPlan()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final
