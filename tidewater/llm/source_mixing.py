"""Mixing sources to target sizes by systematic sampling.

Every source gets a target size by its weight.  Within a source, every
document is due the same expected number of copies, target / source size.
The running sum of expected copies, moved by one random offset per source,
crosses whole numbers; a document is emitted once for each it crosses.  That
is the expected number of copies rounded up or down, never more.

Documents of a source are lined up by size.  Neighbours then differ little in
size, so what a source gives differs from its target by about one of its
largest documents at most, however skewed its sizes are.

Running sums come from a range-partitioned sort, so a source may hold any
share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.operators.ranking import global_rank

# Expected copies are counted in steps of 2 ** -20, so running sums are exact whole numbers.
STEP_BITS = 20


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``sizes``, one row per ``source`` with its ``source_size``, with each source's ``target``.

    Sources in code-point order, null last, weigh ``weights``, repeating.  They
    share ``share`` times all sizes by weight, but none gets more than ``most``
    times its own size; what is left over goes to the others by weight again.
    """
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()], "_place")
    weighed = materialize(
        ranked.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("_place") - 1) % len(weights) + 1).cast("int"))),
        "source-weights",
    )
    limit = most * F.col("source_size")
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    # Each round finds the sources that the level per unit of weight lifts above their limit.
    level, full = 0.0, -1
    while True:
        is_full = limit <= level * F.col("_weight")
        found, taken, free = weighed.agg(
            F.count_if(is_full),
            F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("_weight"))), F.lit(0)),
        ).first()
        if found == full or not free:
            break
        level, full = (total - taken) / free, found
    return weighed.withColumn("target", F.least(limit, level * F.col("_weight"))).drop("_place", "_weight")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    size_col: str = "size",
    source_col: str = "source",
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """``docs`` with the number of ``copies`` that the mix takes of each row.

    ``source_size`` and ``target`` are added too, see :func:`source_targets`;
    columns of these names in ``docs`` are replaced.  A null size counts as 0,
    a null source is a source of its own.  Repeated rows each count.  The same
    rows and ``seed`` give the same copies, however the rows are partitioned.
    """
    added = ("source_size", "target", "copies")
    size = F.coalesce(F.col(size_col).cast("long"), F.lit(0))
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), size.alias("size"), F.col(id_col).alias("id"))
    order = [F.col("source").asc_nulls_last(), "size", F.xxhash64("id"), "id"]
    placed = materialize(global_rank(rows, order, "place"), "placed-documents")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first_place"))
    step = 2**STEP_BITS
    plans = source_targets(sources, weights, share, most).select(
        F.col("source").alias("of_source"),
        "source_size",
        "target",
        "first_place",
        F.coalesce(F.round(F.try_divide("target", "source_size") * step).cast("long"), F.lit(0)).alias("steps"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(step)).alias("start"),
    )

    def whole_numbers_passed(documents):
        return F.shiftright(documents * F.col("steps") + F.col("start"), STEP_BITS)

    before = F.col("place") - F.col("first_place")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return placed.join(plans, F.col("source").eqNullSafe(F.col("of_source"))).select(
        *kept, "source_size", "target", (whole_numbers_passed(before + 1) - whole_numbers_passed(before)).alias("copies")
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Each row of :func:`mix_sources` as often as the mix takes it."""
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.select("*", repeated.alias("_copy")).drop("_copy")
