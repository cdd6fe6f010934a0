"""Approximate queries stay within their stated error of the exact answer."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from tidewater.plans import text, weblog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_hosts_within_2_percent(spark, test_data_dir, folder):
    path = os.path.join(test_data_dir, folder)
    exact = weblog.distinct_host_count(spark, path).first()["hosts"]
    est = weblog.distinct_hosts_approx(spark, path).first()["hosts"]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_hosts_within_5_percent(spark, test_data_dir, folder):
    path = os.path.join(test_data_dir, folder)
    exact = weblog.requests(spark, path).groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("host").alias("exact")
    )
    est = weblog.daily_unique_hosts_approx(spark, path)
    both = exact.join(est, "day", "full").collect()
    assert both and all(r["hosts"] is not None and abs(r["hosts"] - r["exact"]) <= 0.05 * r["exact"] for r in both)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_words_within_2_percent(spark, test_data_dir, folder):
    path = os.path.join(test_data_dir, folder)
    exact = text.word_counts(spark, path).count()
    est = text.distinct_words_approx(spark, path).first()["distinct_words"]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_words_bounds(spark, test_data_dir, folder):
    path = os.path.join(test_data_dir, folder)
    counts = {r["word"]: r["n"] for r in text.word_counts(spark, path).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["n"] for r in text.frequent_words_approx(spark, path).collect()}
    must = {w for w, n in counts.items() if n >= 0.001 * total}
    assert must <= set(got)
    assert all(counts[w] >= 0.0009 * total for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.01 * counts[w] for w in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hosts_of_periods_within_2_percent(spark, test_data_dir, folder):
    path = os.path.join(test_data_dir, folder)
    visits = weblog.visit_days(spark, path).filter("host is not null").toPandas()
    got = weblog.period_unique_hosts_approx(spark, path).collect()
    assert {r["last_day"] for r in got} == set(visits["day"]) and len(got) == visits["day"].nunique()
    for r in random.Random(1).sample(got, 40):
        exact = visits[(visits["day"] >= r["first_day"]) & (visits["day"] <= r["last_day"])]["host"].nunique()
        assert (r["last_day"] - r["first_day"]).days == 29 and abs(r["hosts"] - exact) <= 0.02 * exact
