"""Streaming queries resumed after a stop equal their batch twins."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.time import seconds_between
from tidewater.operators import sessions as sess
from tidewater.operators import text as text_ops
from tidewater.sources.logs import valid_requests
from tidewater.streaming import sessions as live
from tidewater.streaming import words as swords


def split_into_files(spark, df, folder, parts):
    """Writes ``df`` as ``parts`` Parquet files into ``folder`` and returns their paths."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    paths = []
    for i in range(parts):
        out = f"{folder}/stage/part{i}"
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def deliver(paths, source):
    """Moves finished files into the watched folder, as a file feed would."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))


@pytest.fixture()
def weblog(spark, test_data_dir):
    return spark.read.parquet(os.path.join(test_data_dir, "sf0.001", "weblog_lines.parquet"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_counts_resume(spark, test_data_dir, scratch):
    lines = spark.read.parquet(os.path.join(test_data_dir, "sf0.001", "text_lines.parquet"))
    paths = split_into_files(spark, lines, scratch, 3)
    src, work = f"{scratch}/src", f"{scratch}/work"
    deliver(paths[:1], src)
    swords.run_word_counts(spark, src, work)
    deliver(paths[1:], src)
    got = swords.run_word_counts(spark, src, work)
    assert rows(got) == rows(text_ops.word_counts(text_ops.stripped_token_rows(lines)))


def newest_month_first(spark, weblog, folder):
    """One delivery per month of the log files, newest first."""
    months = sorted((r[0] for r in weblog.select(F.right("file", F.lit(7))).distinct().collect()), reverse=True)
    paths = []
    for month in months[:3] + months[-2:]:
        out = f"{folder}/stage/{month}"
        weblog.filter(F.col("file").endswith(month)).coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def test_sessions_and_ranking_do_not_depend_on_arrival_order(spark, weblog, scratch, monkeypatch):
    monkeypatch.setattr(live, "BATCHES_PER_TABLE", 2)
    paths = newest_month_first(spark, weblog, scratch)
    src, work = f"{scratch}/src", f"{scratch}/work"
    for path in paths:
        deliver([path], src)
        closed = live.run_sessions(spark, src, f"{work}/sessions")
        ranking = live.run_top_visitors(spark, src, f"{work}/ranking")
    requests = valid_requests(spark.read.parquet(src))
    assert rows(ranking) == rows(sess.top_visitors_per_year(requests))
    every = sess.sessionize(requests)
    newest = requests.agg(F.max("ts")).first()[0]
    log = live.run_session_log(spark, src, f"{work}/sessions")
    last, clock = log.newest()
    assert clock == newest and last == len(paths) - 1
    assert rows(log.sessions(last)) == rows(every.drop("duration_s"))
    silent = every.filter(seconds_between(F.col("session_end"), F.lit(str(newest)).cast("timestamp_ntz")) >= 1800)
    assert rows(closed) == rows(silent)
    # What each run said about closed sessions adds up to those closed now.
    emitted = log.changes(0, last).groupBy(*log.columns).agg(F.sum("closed").alias("n"))
    assert rows(emitted.filter("n = 1").drop("n")) == rows(closed.drop("duration_s"))
    assert emitted.filter("n not in (0, 1)").isEmpty()


def log_lines(requests):
    """Made-up log lines of ``(host, time)``."""
    stamp = "%d/%b/%Y:%H:%M:%S +0000"
    return [("f", i, f'{h} - - [{t.strftime(stamp)}] "GET / HTTP/1.0" 200 5') for i, (h, t) in enumerate(requests)]


@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 400)), min_size=1, max_size=25), st.integers(1, 3))
@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
def test_sessions_joined_in_any_order_equal_one_cut(spark, minutes, parts):
    start = dt.datetime(2024, 12, 31, 21)
    requests = spark.createDataFrame([(h, start + dt.timedelta(minutes=7.5 * m)) for h, m in minutes], "host string, ts timestamp_ntz")
    joined = None
    for i in range(parts):
        some = sess.sessionize(requests.filter(F.pmod(F.xxhash64("ts"), F.lit(parts)) == i)).drop("duration_s")
        joined = live.join_sessions(some if joined is None else joined.unionByName(some), ["host"])
    assert rows(joined) == rows(sess.sessionize(requests).drop("duration_s"))
