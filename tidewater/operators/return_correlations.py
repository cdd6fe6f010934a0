"""Correlation of daily returns for every pair of instruments.

A join on the day would make one row per pair and day.  Instead the instruments
are dealt over blocks, and each pair of blocks is one task's group: it holds the
return series of two blocks, one number a day, and compares them as matrices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.operators.prices import daily_steps

INSTRUMENTS_PER_BLOCK = 64


def return_correlations(quotes: DataFrame) -> DataFrame:
    """``(symbol_a, symbol_b, days, corr)`` for pairs with returns on at least two common dates.

    ``symbol_a`` is the smaller of the two.  Returns are those of
    :func:`daily_steps`; only common dates count.  ``corr`` is the Pearson
    correlation, null if either instrument's returns are all equal on them.
    """
    steps = daily_steps(quotes).filter("return is not null")
    series = steps.groupBy("Symbol").agg(F.collect_list(F.unix_date("Date")).alias("days"), F.collect_list("return").alias("returns"))
    series = materialize(series, "return_series")
    blocks = -(-series.count() // INSTRUMENTS_PER_BLOCK)
    own = F.pmod(F.xxhash64("Symbol"), F.lit(max(blocks, 1))).cast("int")
    dealt = series.withColumn("block", own).withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
    cells = dealt.select("*", F.least("block", "partner").alias("first"), F.greatest("block", "partner").alias("second"))
    return cells.groupBy("first", "second").applyInArrow(_correlate, "symbol_a string, symbol_b string, days long, corr double")


def _correlate(cell: pa.Table) -> pa.Table:
    """Correlations of all pairs in one block, or of all pairs across two."""
    rows = sorted(cell.select(["Symbol", "block", "days", "returns"]).to_pylist(), key=lambda r: r["block"])
    days = {day: i for i, day in enumerate(sorted({d for r in rows for d in r["days"]}))}
    x = np.full((len(rows), len(days)), np.nan)
    for line, row in zip(x, rows):
        line[[days[d] for d in row["days"]]] = row["returns"]
    blocks = np.array([r["block"] for r in rows])
    one_block = cell["first"][0].as_py() == cell["second"][0].as_py()
    found: dict[str, list] = {"symbol_a": [], "symbol_b": [], "days": [], "corr": []}
    for i, row in enumerate(rows):
        start = i + 1 if one_block else int(np.searchsorted(blocks, row["block"], "right"))
        others = x[start:]
        common = ~np.isnan(others) & ~np.isnan(x[i])
        counts = common.sum(1)
        enough = np.flatnonzero(counts > 1)
        common, counts = common[enough], counts[enough]
        a, b = np.broadcast_to(x[i], common.shape), others[enough]
        vary = np.ones(len(enough), bool)
        for side in (a, b):
            vary &= np.where(common, side, np.inf).min(1, initial=np.inf) < np.where(common, side, -np.inf).max(1, initial=-np.inf)
        a, b = (np.where(common, side - np.where(common, side, 0).sum(1, keepdims=True) / counts[:, None], 0) for side in (a, b))
        spread = np.sqrt((a**2).sum(1) * (b**2).sum(1))
        vary &= spread > 0
        corr = np.clip((a * b).sum(1) / np.where(vary, spread, 1), -1, 1)
        for j, n, value, known in zip(enough + start, counts.tolist(), corr.tolist(), vary):
            names = sorted((row["Symbol"], rows[j]["Symbol"]))
            for column, entry in zip(found.values(), (*names, n, value if known else None)):
                column.append(entry)
    return pa.table(found, pa.schema([("symbol_a", pa.string()), ("symbol_b", pa.string()), ("days", pa.int64()), ("corr", pa.float64())]))
