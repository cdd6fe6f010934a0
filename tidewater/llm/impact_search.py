"""Exact top-k search by inner product over an impact-ordered index.

Vectors hold small integers.  A posting says which impact a dimension has in a
vector.  The index keeps postings in segments of equal quantised impact,
largest first, and adds them to the scores of all queries score-at-a-time.
After each segment, what is left of a vector bounds how far its score can still
move.  Once few vectors can still be among the best ``k``, the rest is proved
out and those few are scored exactly.

Vectors are dealt into blocks of bounded size.  A block's index is built once, and
all queries stream past it, so no task holds more than a block and a few queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.operators.ranking import top_k_per_group

BLOCK_VECTORS = 8192
QUERIES_AT_ONCE = 1024
# Segments halve the impact: 16 and more, 8 to 15, and so on; the last holds the rest.
LEAST_IMPACTS = (16, 8, 4, 0)
# Scoring stops once this share of a block's vectors may still be members.
STOP_SHARE = 0.02


class ImpactIndex:
    """The postings of one block of integer vectors in impact-ordered segments."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        impact, above = np.abs(self.vectors), np.inf
        self.segments = []
        for least in LEAST_IMPACTS:
            segment = np.where((impact >= least) & (impact < above), self.vectors, 0.0)
            rest = np.sqrt((np.where(impact < least, self.vectors, 0.0) ** 2).sum(1))
            self.segments.append((segment, rest))
            above = least

    def search(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, positions and exact scores of all vectors that may be among its best ``k``."""
        count = len(self.vectors)
        if count <= k:
            return [(np.arange(count), self.vectors @ q) for q in queries]
        found: list = [None] * len(queries)
        open_, scores = np.arange(len(queries)), np.zeros((len(queries), count))
        norms = np.sqrt((queries**2).sum(1))
        for segment, rest in self.segments:
            scores += queries[open_] @ segment.T
            # By Cauchy-Schwarz a score moves at most this far from here on.
            slack = norms[open_, None] * rest + 1e-6
            sure = np.partition(scores - slack, count - k, axis=1)[:, count - k]
            possible = scores + slack >= sure[:, None]
            last = segment is self.segments[-1][0]
            done = last | (possible.sum(1) <= max(2 * k, STOP_SHARE * count))
            for i in np.flatnonzero(done):
                members = np.flatnonzero(possible[i])
                found[open_[i]] = members, self.vectors[members] @ queries[open_[i]]
            open_, scores = open_[~done], scores[~done]
            if not len(open_):
                break
        return found


def quantised(vector: Column, scale: int = 64) -> Column:
    """Each component ``x`` as ``floor(scale * x)``; null if one is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < math.inf))
    return F.when(fine, whole)


def top_k_search(
    vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of every query row.

    Queries are the rows of ``vectors`` for which ``is_query`` holds;
    candidates are all rows with another id.  Ties go to the smaller id.  Rows
    whose vector is null, or that have no id, take no part, and repeated rows
    count once.  All vectors must have the same length.
    """
    rows = vectors.filter(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).distinct()
    rows = materialize(rows, "vectors")
    parts = max(1, math.ceil(rows.count() / BLOCK_VECTORS))
    own, every = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    columns = ["part", "asks", "id", "vector"]
    candidates = rows.withColumn("asks", F.lit(False)).withColumn("part", own).select(columns)
    queries = rows.filter("asks").withColumn("part", every).select(columns)
    # The vectors of a block come first, then all queries stream past their index.
    ordered = candidates.unionByName(queries).repartition(parts, "part").sortWithinPartitions("part", "asks")
    best = ordered.mapInArrow(partial(_search_blocks, k=k), "query_id long, vec_id long, score long")
    ranked = top_k_per_group(best, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answers the queries of one block after another; each follows the vectors of its block."""
    block, ids, vectors, index = None, [], [], None
    for batch in batches:
        parts, asks, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        x = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1).astype(np.float64)
        ends = np.flatnonzero((np.diff(parts) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
        for rows in np.split(np.arange(len(own)), ends):
            if not len(rows):
                continue
            if parts[rows[0]] != block:
                block, ids, vectors, index = parts[rows[0]], [], [], None
            if not asks[rows[0]]:
                ids.append(own[rows])
                vectors.append(x[rows])
                continue
            if index is None and vectors:
                ids, index = np.concatenate(ids), ImpactIndex(np.concatenate(vectors))
            for i in range(0, len(rows) if index else 0, QUERIES_AT_ONCE):
                some = rows[i : i + QUERIES_AT_ONCE]
                yield _best_of_block(index, ids, own[some], x[some], k)


def _best_of_block(index: ImpactIndex, ids: np.ndarray, queries: np.ndarray, x: np.ndarray, k: int) -> pa.RecordBatch:
    columns: tuple[list, list, list] = ([], [], [])
    # One more than k, as the query itself may be among the best.
    for query, (members, scores) in zip(queries, index.search(x, k + 1)):
        members, scores = members[ids[members] != query], scores[ids[members] != query]
        best = np.lexsort((ids[members], -scores))[:k]
        for column, values in zip(columns, (np.full(len(best), query), ids[members[best]], np.rint(scores[best]))):
            column.append(values)
    arrays = [pa.array(np.concatenate(c).astype(np.int64)) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, names=["query_id", "vec_id", "score"])
