"""Held-out split and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SAMPLE_PARTITIONS = 24


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of ids that models never learn from (false for a null id)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key_col: str, size: int) -> DataFrame:
    """About ``size`` of ``rows``, or all if there are fewer, spread evenly by a hash of their key.

    The sample is dealt over a fixed number of partitions, so later steps on it
    use many cores however few files it came from.
    """
    count = rows.count()
    if count > size:
        # Hashes are spread over all 64-bit integers; the sample is the lowest part of them.
        rows = rows.filter(F.xxhash64(key_col) < F.lit(size * 2**64 // count - 2**63))
    return rows.repartition(SAMPLE_PARTITIONS)
