"""SimHash fingerprints and near-duplicate groups by multi-index hashing.

A fingerprint summarises the word shingles of a text in 64 bits; similar texts
differ in few bits.  Fingerprints within a small distance are found without
comparing pairs:

1. Every fingerprint is split into two 32-bit segments.  The Hamming ball of
   radius one within each segment is enumerated, the other segment kept: 65
   codes with the fingerprint itself.
2. A table maps each code to the fingerprints whose balls hold it.  Two
   fingerprints that differ in at most two bits always share a code: one
   differing bit flipped leads from either to the same code.
3. Matches of a code are verified by their complete distance and linked to the
   smallest of them.

A code differs from each of its fingerprints in one known bit, so a table
entry is a 64-bit set that Spark builds with ``bit_or`` before and after the
shuffle.  Its size is fixed, however many near copies a text has.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.llm.rows import add_columns
from tidewater.operators.graph import star_links

HASH_SEED = 42
BITS = 64
SEGMENT_BITS = 32
# Hashes turned into bits at once; bounds the memory of very long texts.
HASH_BLOCK = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of ``text`` as an unsigned 64-bit integer.

    A-Z are lower-cased and words are runs without ASCII white space.  Each
    shingle counts as often as it occurs; a text with fewer words than a
    shingle is one shingle, and one without words (or null) has fingerprint 0.
    A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    count = len(words) - n + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, count, HASH_BLOCK):
        block = hashes[i : i + HASH_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with its SimHash as a signed 64-bit ``simhash``."""

    def start():
        def compute(texts: list) -> dict[str, list]:
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            return {"simhash": found.view(np.int64)}

        return compute

    return add_columns(docs, text_col, "simhash long", start)


def near_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct ``simhash`` values within ``max_distance`` bits.

    Values in one ball are linked to the smallest of them that is near enough,
    so there are at most 65 links per value and every pair within the distance
    is connected.  ``max_distance`` is 0, 1 or 2.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("fingerprints are linked at 0, 1 or 2 differing bits")
    # Each value becomes 65 rows, so the few large partitions of a small column would be slow.
    values = prints.select("simhash").distinct().repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if not max_distance:
        return values.select(F.col("simhash").alias("u"), F.col("simhash").alias("v")).limit(0)
    low = [1 << i for i in range(SEGMENT_BITS)]
    high = [1 << i for i in range(SEGMENT_BITS, BITS - 1)] + [-(1 << (BITS - 1))]
    ball = F.array(*[F.lit(flip).cast("long") for flip in [0, *low, *high]])
    table = (
        values.select("simhash", F.explode(ball).alias("flip"))
        .groupBy(F.col("simhash").bitwiseXOR(F.col("flip")).alias("code"))
        .agg(F.bit_or("flip").alias("flips"), F.max(F.col("flip") == 0).alias("own"))
        .filter(F.bit_count("flips") + F.col("own").cast("int") > 1)
    )
    flips = F.filter(ball, lambda flip: F.when(flip == 0, F.col("own")).otherwise(F.col("flips").bitwiseAND(flip) != 0))
    matches = table.select(F.transform(flips, lambda flip: F.col("code").bitwiseXOR(flip)).alias("near"))
    if max_distance == 2:
        # All matches of a code are within two bits of each other.
        links = matches.select(F.array_min("near").alias("v"), F.explode("near").alias("u"))
    else:
        pairs = F.flatten(F.transform("near", lambda a: F.transform("near", lambda b: F.struct(a.alias("v"), b.alias("u")))))
        links = matches.select(F.inline(pairs))
    distance = F.bit_count(F.col("u").bitwiseXOR(F.col("v")))
    return links.filter((distance > 0) & (distance <= max_distance)).select("u", "v")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """``(id_col, simhash, component_id)`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_distance`` bits are
    linked, and ``component_id`` is the smallest id reachable over links.
    Texts that are null, empty or blank share fingerprint 0 and are linked
    like any others.  Repeated rows come back repeated; null ids take part but
    never name a group, unless it has no other.  ``id_col`` may be of any
    orderable type.
    """
    prints = materialize(
        with_fingerprints(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text", shingle_words)
        .select("_id", "simhash"),
        "simhash",
    )
    # One row per distinct fingerprint from here on: copies are settled by it.
    smallest = prints.groupBy("simhash").agg(F.min("_id").alias("first_id"), F.max("simhash").alias("value"))
    stars = star_links(near_fingerprints(prints, max_distance))
    rooted = smallest.join(stars.select(F.col("u").alias("value"), F.col("v").alias("root")), "value", "left").select(
        "value", "first_id", F.coalesce("root", "value").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.max("root").alias("group"))
    labels = materialize(
        rooted.join(groups.select("group", "component_id"), F.col("root") == F.col("group")).select(
            F.col("value").alias("simhash"), "component_id"
        ),
        "simhash-groups",
    )
    return prints.join(labels, "simhash").select(F.col("_id").alias(id_col), "simhash", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """The row with the smallest id of each near-duplicate group, with all its columns.

    Rows with equal ids are told apart by their position, so exactly one row
    of each group stays; a row with a null id stays only if its group has no other.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    keyed = numbered.select(
        F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_row").alias("row")).alias("_key"),
        F.col(text_col).alias("_text"),
    )
    groups = near_duplicate_groups(keyed, "_key", "_text", shingle_words, max_distance)
    # Written first, the list of dropped rows has a known size: unless it is large, no text is shuffled.
    dropped = materialize(groups.filter(F.col("_key") != F.col("component_id")).select(F.col("_key.row").alias("_row")), "dropped")
    return numbered.join(dropped, "_row", "left_anti").select(*docs.columns)
