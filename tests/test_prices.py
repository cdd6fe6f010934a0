"""Price statistics on small hand-made series."""

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tidewater.operators import prices as ops
from tidewater.operators import return_correlations as correlations
from tidewater.plans.quotes import QUOTE_QUESTIONS, query_quotes
from tidewater.sources.quotes import QUOTE_SCHEMA, load_quotes

D = dt.date


def quotes(spark, rows):
    full = [(s, d, None, h, None, c, None, v) for s, d, h, c, v in rows]
    return spark.createDataFrame(full, QUOTE_SCHEMA)


@pytest.fixture()
def basic(spark):
    return quotes(spark, [
        ("X", D(2020, 1, 2), 60.0, 59.5, 100),
        ("X", D(2020, 6, 1), 70.0, 60.0, 200),
        ("X", D(2021, 1, 4), 80.0, 75.5, 300),
    ])


def one(df, col):
    return [r[col] for r in df.collect()]


def test_basic_series(basic):
    hv = sorted(one(ops.high_volume_ratio(basic), "HV"), reverse=True)
    assert hv == pytest.approx([0.6, 0.35, 80 / 300])
    peak = ops.peak_day(basic).first()
    assert (peak["Date"], peak["High"]) == (D(2021, 1, 4), 80.0)
    assert one(ops.average_close(basic), "avg_close") == [pytest.approx(65.0)]
    vr = ops.volume_range(basic).first()
    assert (vr["min_volume"], vr["max_volume"]) == (100, 300)
    assert one(ops.days_closing_below(basic), "days") == [1]
    assert one(ops.high_volume_correlation(basic), "corr") == [pytest.approx(1.0)]
    yearly = {r["year"]: r["High"] for r in ops.yearly_high(basic).collect()}
    assert yearly == {2020: 70.0, 2021: 80.0}


def test_dirty_series(spark):
    df = quotes(spark, [
        ("Z", D(2020, 1, 2), 10.0, None, 0),
        ("Z", D(2020, 1, 3), 12.0, 50.0, None),
        ("Z", D(2020, 1, 1), 12.0, 70.0, 5),
        ("Z", D(2020, 1, 1), 12.0, 70.0, 5),
        ("Z", D(2020, 1, 6), None, 80.0, 7),
        ("C", D(2020, 1, 2), 5.0, 5.0, 9),
        ("C", D(2020, 1, 3), 5.0, 5.0, 11),
        ("N", D(2020, 1, 3), None, None, None),
    ])
    hv = {(r["Symbol"], r["Date"]): r["HV"] for r in ops.high_volume_ratio(df).collect()}
    assert hv[("Z", D(2020, 1, 2))] is None and hv[("Z", D(2020, 1, 3))] is None
    peak = {r["Symbol"]: (r["Date"], r["High"]) for r in ops.peak_day(df).collect()}
    assert peak == {"Z": (D(2020, 1, 1), 12.0), "C": (D(2020, 1, 2), 5.0)}
    corr = {r["Symbol"]: r["corr"] for r in ops.high_volume_correlation(df).collect()}
    assert corr["C"] is None and corr["N"] is None
    below = {r["Symbol"]: r["days"] for r in ops.days_closing_below(df).collect()}
    assert below == {"Z": 1, "C": 2, "N": 0}
    vr = {r["Symbol"]: (r["min_volume"], r["max_volume"]) for r in ops.volume_range(df).collect()}
    assert vr["Z"] == (0, 7) and vr["N"] == (None, None)
    problems = {(r["Symbol"], r["Date"]): r["problem"] for r in load_quotes(df).collect()}
    assert problems[("Z", D(2020, 1, 2))] == "null_price"
    assert problems[("Z", D(2020, 1, 3))] == "null_volume"
    assert problems[("C", D(2020, 1, 2))] is None
    summary = {r["Symbol"]: r for r in ops.quote_summary(df).collect()}
    assert summary["Z"]["rows"] == 5 and summary["Z"]["peak_date"] == D(2020, 1, 1)
    assert summary["N"]["peak_date"] is None and summary["N"]["peak_high"] is None


@pytest.mark.parametrize(
    "question,frame",
    [
        ("peak_day", ops.peak_day),
        ("average_close", ops.average_close),
        ("volume_range", ops.volume_range),
        ("days_closing_below", ops.days_closing_below),
        ("high_volume_correlation", ops.high_volume_correlation),
        ("yearly_high", ops.yearly_high),
    ],
)
def test_sql_twins_agree(spark, basic, question, frame):
    a = sorted(tuple(r) for r in frame(basic).collect())
    b = sorted(tuple(r) for r in query_quotes(basic, QUOTE_QUESTIONS[question]).collect())
    assert a == b


def test_csv_round_trip(spark, basic, scratch):
    from tidewater.sources.quotes import read_quote_csv

    basic.write.option("header", True).csv(f"{scratch}/csv")
    back = read_quote_csv(spark, f"{scratch}/csv")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in basic.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_view_answers_match_dataframe_answers(spark, test_data_dir, folder):
    import os

    from tidewater.plans.quotes import quote_sql_queries

    rows = quote_sql_queries(spark, os.path.join(test_data_dir, folder)).collect()
    assert rows and all(r["matches"] for r in rows)
    assert {r["question"] for r in rows} == {
        "peak_day", "average_close", "volume_range", "days_closing_below", "high_volume_correlation", "yearly_high"
    }


def test_constant_columns_have_no_correlation_in_any_partitions(spark):
    # 0.1 and 78.61 are no exact binary fractions, so merged partial sums differ in their last digits.
    rows = [(f"{c}", D(2020, 1, 1) + dt.timedelta(i), c, 1.0, i) for c in (0.1, 78.61, 1e9 / 3) for i in range(101)]
    rows += [("volume", D(2020, 1, 1) + dt.timedelta(i), 0.1 * i, 1.0, 7) for i in range(101)]
    rows += [("unmatched", D(2020, 1, 1), 1.0, 1.0, 1), ("unmatched", D(2020, 1, 2), 1.0, 1.0, 2), ("unmatched", D(2020, 1, 3), 2.0, 1.0, None)]
    for parts in (1, 3, 7):
        df = quotes(spark, rows).repartition(parts)
        assert set(one(ops.high_volume_correlation(df), "corr")) == {None}
        assert set(one(ops.quote_summary(df), "corr")) == {None}
        assert set(one(query_quotes(df, QUOTE_QUESTIONS["high_volume_correlation"]), "corr")) == {None}


@pytest.mark.parametrize("per_block", [64, 2])
def test_return_correlations_in_any_blocks(spark, monkeypatch, per_block):
    monkeypatch.setattr(correlations, "INSTRUMENTS_PER_BLOCK", per_block)
    rng = np.random.default_rng(13)
    prices = {s: 50 * np.exp(np.cumsum(rng.normal(0, 0.02, 40))) for s in "ABCDE"}
    prices |= {"flat": np.full(40, 7.0), "twice A": 2 * prices["A"]}
    rows = [(s, D(2024, 1, 1) + dt.timedelta(i), None, float(p[i]), 1) for s, p in prices.items() for i in range(40) if rng.random() < 0.8]
    rows += [("short", D(2024, 1, 3), None, 1.0, 1), ("short", D(2024, 1, 4), None, 2.0, 1)] + rows[:9]
    series = pd.DataFrame([(r[0], r[1], r[3]) for r in rows], columns=["s", "d", "p"]).groupby(["s", "d"])["p"].max().unstack(0)
    returns = pd.DataFrame({s: series[s].dropna().pct_change() for s in series})
    got = {(r["symbol_a"], r["symbol_b"]): (r["days"], r["corr"]) for r in correlations.return_correlations(quotes(spark, rows)).collect()}
    want = {}
    for a, b in combinations(sorted(returns), 2):
        both = returns[[a, b]].dropna()
        if len(both) > 1:
            want[a, b] = len(both), None if "flat" in (a, b) else pytest.approx(both[a].corr(both[b]))
    assert got == want
