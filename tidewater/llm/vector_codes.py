"""Compresses vectors to one byte per part with learned codebooks.

A vector is cut into parts; each part is replaced by the number of its nearest
entry in a codebook of that part.  Codebooks are learned by rounds of assigning
parts and averaging them.  Most parts keep their entry from round to round, and
adaptive bounds prove it without comparing a part with all entries (Drake and
Hamerly, *Accelerated k-means with adaptive distance bounds*, 2012):

- Each part keeps a list of its closest other entries with lower bounds of their
  distances, in ascending order, and one outer bound for all entries not listed.
- When entries move, the bounds shrink by the distance moved.  Bounds above the
  distance to the part's own entry prove that it is still nearest.
- Entries whose bounds prove nothing are measured in whole numbers.  Only if the
  outer bound fails too is a part compared with all entries again.
- The lists' length follows how many of their entries were needed.

The lists are columns of a table written each round, so a lost executor's part
of the work is redone from the last table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import new_work_dir, remove_own_folder
from tidewater.llm.rows import add_columns

FIRST_LENGTH = 16
# Lists are as long as all but this share of the parts need.
SPARED_SHARE = 0.02
# Bounds are widened by this much against rounding.
UP = 1 + 1e-6
NONE = np.iinfo(np.int64).max


def _ranked(x: np.ndarray, entries: np.ndarray, count: int) -> np.ndarray:
    """For each row of ``x`` its ``count`` nearest entries as distance * entries + index, ascending."""
    size = len(entries)
    distances = (x**2).sum(1)[:, None] - 2 * (x @ entries.T) + (entries**2).sum(1)
    keys = distances.astype(np.int64) * size + np.arange(size)
    if size > count:
        keys = np.partition(keys, count - 1, axis=1)[:, :count]
    keys.sort(axis=1)
    return np.pad(keys, ((0, 0), (0, count - keys.shape[1])), constant_values=NONE)


def nearest_entries(x, codes, near, low, old, entries):
    """Moves each row of ``x`` to its nearest entry after ``old`` entries became ``entries``.

    ``near`` lists each row's closest other entries, -1 standing for all that
    are not listed, and ``low`` their lower bounds.  ``codes``, ``near`` and
    ``low`` are changed in place.  Returns the squared distances, and how many
    listed entries each row had to measure: the length of its list if that was not enough.
    Distances are whole numbers and ties go to the smaller index.
    """
    size, width = len(entries), near.shape[1]
    moved = np.sqrt(((entries - old) ** 2).sum(1)) * UP
    moved = np.append(moved, moved.max())
    low[:] = np.minimum.accumulate((low - moved[near])[:, ::-1], axis=1)[:, ::-1]
    errors = ((x - entries[codes]) ** 2).sum(1).astype(np.int64)
    unsure = (low <= np.sqrt(errors)[:, None] * UP).sum(1)
    lost = (unsure > 0) & (near[np.arange(len(x)), unsure - 1] < 0)

    some = np.flatnonzero((unsure > 0) & ~lost)
    keys = np.full((len(some), width + 1), NONE)
    keys[:, 0] = errors[some] * size + codes[some]
    for i in range(unsure[some].max(initial=0)):
        at = np.flatnonzero(unsure[some] > i)
        rows = some[at]
        entry = near[rows, i]
        keys[at, i + 1] = ((x[rows] - entries[entry]) ** 2).sum(1).astype(np.int64) * size + entry
    keys.sort(axis=1)

    every = np.flatnonzero(lost)
    for rows, keys, known in (
        (some, keys, np.arange(width) < unsure[some][:, None]),
        (every, _ranked(x[every], entries, width + 1), np.ones((len(every), width), bool)),
    ):
        errors[rows], codes[rows] = np.divmod(keys[:, 0], size)
        others = keys[:, 1:]
        near[rows] = np.where(known, np.where(others == NONE, -1, others % size), near[rows])
        low[rows] = np.where(known, np.where(others == NONE, np.inf, np.sqrt(others // size)), low[rows])
    near[:, -1] = -1
    low[:] = np.maximum(np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1], 0) / UP
    return errors, np.where(lost, width, unsure)


def _table_of(column: pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _assign(state: DataFrame, old: np.ndarray, books: np.ndarray, length: int) -> DataFrame:
    """``state`` after every part moved to its nearest entry of ``books``, with lists of ``length``."""
    parts, _, wide = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            x = _table_of(column["x"], n).astype(float).reshape(n, parts, wide)
            if 4 * wide * np.abs(x).max() ** 2 > 2**53:
                raise ValueError("vectors have components too large for exact distances")
            codes = _table_of(column["codes"], n).astype(np.int64)
            near = _table_of(column["near"], n).reshape(n, parts, -1)
            # A longer list repeats the outer bound; a shorter one makes its last bound the outer one.
            taken = np.minimum(np.arange(length + 1), near.shape[2] - 1)
            near = near[:, :, taken].astype(np.int64)
            low = _table_of(column["low"], n).reshape(n, parts, -1)[:, :, taken].astype(float)
            near[:, :, -1] = -1
            found = [nearest_entries(x[:, p], codes[:, p], near[:, p], low[:, p], old[p], books[p]) for p in range(parts)]

            def lists(values: np.ndarray, kind: type) -> pa.Array:
                values = values.reshape(n, -1)
                offsets = np.arange(n + 1, dtype=np.int32) * values.shape[1]
                return pa.ListArray.from_arrays(offsets, values.astype(kind).ravel())

            column |= {
                "codes": lists(codes, np.int16),
                "near": lists(near, np.int16),
                "low": lists(low, np.float32),
                "error": pa.array(sum(errors for errors, _ in found)),
                "measured": lists(np.stack([measured for _, measured in found], 1), np.int16),
            }
            yield pa.RecordBatch.from_arrays([column[name] for name in names], names=names)

    names = state.columns
    return state.mapInArrow(run, state.schema)


def _averages(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with every used entry replaced by the average of its parts, rounded down."""
    parts, size, wide = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of an entry's sums counts its parts.
        sums = np.zeros((parts * size, wide + 1), np.int64)
        for batch in batches:
            x = _table_of(batch.column(0), batch.num_rows).reshape(-1, parts, wide)
            codes = _table_of(batch.column(1), batch.num_rows).astype(np.int64)
            for p in range(parts):
                np.add.at(sums, p * size + codes[:, p], np.pad(x[:, p], ((0, 0), (0, 1)), constant_values=1))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_pydict({"entry": pa.array(used, pa.int32()), "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    def merge(partial: pa.Table) -> pa.Table:
        total = _table_of(partial["sums"].combine_chunks(), partial.num_rows).sum(0)
        return pa.table({"entry": partial["entry"][:1], "sums": pa.array([total], pa.list_(pa.int64()))})

    partial = state.select("x", "codes").mapInArrow(add_up, "entry int, sums array<long>")
    averages = books.reshape(parts * size, wide).copy()
    # One row per entry: the codebooks themselves bound what arrives here.
    for entry, sums in partial.groupBy("entry").applyInArrow(merge, "entry int, sums array<long>").collect():
        averages[entry] = np.array(sums[:-1]) // sums[-1]
    return averages.reshape(books.shape)


def _next_length(state: DataFrame, length: int, size: int) -> int:
    """The list length that spares all but a small share of the parts a comparison with all entries."""
    measured = state.select(F.explode("measured").alias("measured")).groupBy("measured").count().orderBy("measured").collect()
    counts = np.zeros(length + 2)
    for value, count in measured:
        counts[value] = count
    enough = int(np.argmax(np.cumsum(counts) >= (1 - SPARED_SHARE) * counts.sum()))
    return min(2 * length if enough > length else max(enough, 1), size)


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """The codes of ``vectors`` and the codebooks, as whole numbers by part, entry and component.

    Components x become floor(scale * x).  The codebooks start as the parts of
    the ``entries`` vectors with the smallest ids (all, if there are fewer) and
    are averaged ``rounds`` times; entries without parts stay as they are.

    The first result has the columns of ``vectors`` but ``vector_col``, with an
    array ``codes`` of one entry index per part and ``error``, the squared
    distance between the vector and its entries; columns of these names are
    replaced.  Left out are vectors that are null or empty, hold null or
    non-finite components, or differ in length from the one with the smallest
    id.  Repeated rows each count.  Raises if the length is no multiple of
    ``parts``, or for components too large for exact distances (several thousand).
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    others = [F.col(c) for c in vectors.columns if c.lower() not in (vector_col.lower(), "codes", "error")]
    usable = vectors.filter(finite & (F.size(vector_col) > 0)).select(
        F.struct(F.lit(0).alias("_"), *others).alias("row"),
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("x"),
    )
    first = [r["x"] for r in usable.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).select("x").collect()]
    wide = len(first[0]) if first else parts
    if wide % parts:
        raise ValueError(f"vectors of {wide} components cannot be cut into {parts} equal parts")
    first = [x for x in first if len(x) == wide]
    books = np.array(first, float).reshape(-1, parts, wide // parts).transpose(1, 0, 2)

    length = FIRST_LENGTH
    lists = parts * (length + 1)
    state = usable.filter(F.size("x") == wide).select(
        "row",
        "x",
        F.array_repeat(F.lit(0).cast("short"), parts).alias("codes"),
        F.array_repeat(F.lit(-1).cast("short"), lists).alias("near"),
        F.array_repeat(F.lit(0).cast("float"), lists).alias("low"),
        F.lit(0).cast("long").alias("error"),
        F.array().cast("array<short>").alias("measured"),
    )
    old, path = books, None
    for turn in range(rounds + 1):
        before, path = path, new_work_dir(spark, "vector-codes")
        _assign(state, old, books, length).write.parquet(path)
        state = spark.read.parquet(path)
        if before:
            remove_own_folder(spark, before)
        if turn < rounds and first:
            old, books = books, _averages(state, books)
            length = _next_length(state, length, len(first)) if turn else length
    kept = [F.col("row")[c].alias(c) for c in vectors.columns if c.lower() not in (vector_col.lower(), "codes", "error")]
    return state.select(*kept, "codes", "error"), books.astype(np.int64)


def restore_vectors(coded: DataFrame, books: np.ndarray, scale: int = 1024) -> DataFrame:
    """``coded`` with the vector that its ``codes`` stand for as ``restored``, null for null codes."""

    def start():
        def compute(codes: list) -> dict[str, list]:
            return {"restored": [None if c is None else (books[np.arange(len(books)), c].ravel() / scale).tolist() for c in codes]}

        return compute

    return add_columns(coded, "codes", "restored array<float>", start)
