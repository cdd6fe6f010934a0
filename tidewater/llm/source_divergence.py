"""How far the vocabularies of sources lie apart, by cube partitioning.

Each source of a language is compared with every other over all terms of the
language.  One task per pair would read each source once per partner, and one
task per source would hold a whole vocabulary.  Instead the work is a cube
with the axes source, source and term, cut into cells of bounded size:

1. The terms of a language are dealt over term blocks and its sources over
   source blocks.  A slice is one source's term probabilities in one term block.
2. Every slice is copied to the cells (source block, source block, term
   block) that need it, one per source block.  A cell compares the sources of
   its two blocks over its terms.
3. The partial divergences of a pair are added up along the term axis.

All values are whole numbers, so results do not depend on the order of any sum.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.operators.ranking import top_k_per_group

# Probabilities are whole multiples of one in a thousand million.
SCALE = 1_000_000_000
# A cell holds about this many sources on each side, and this many terms.
SOURCES_PER_BLOCK = 16
TERMS_PER_BLOCK = 4096
# Texts are split into words in parts of this many bytes.
TEXT_PART = 1_000_000
# A task passes its counts on when it holds this many terms.
HELD_TERMS = 200_000

GROUP = ["lang", "source"]
# Bytes of ASCII letters and of all other characters beyond ASCII belong to terms.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of ``text``, A-Z lower-cased, in lists of bounded size."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + TEXT_PART)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, n_docs)``: occurrences of each term and documents with it.

    ``docs`` has the columns lang, source and text.  A term is a run of ASCII
    letters and characters beyond ASCII, with A-Z lower-cased.
    """

    def table(counts: dict) -> pa.RecordBatch:
        lang, source, term, n, n_docs = zip(
            *((*group, term, n, in_docs[term]) for group, (all_n, in_docs) in counts.items() for term, n in all_n.items())
        )
        columns = [pa.array(lang), pa.array(source), pa.array(term, pa.binary()).view(pa.string()), pa.array(n), pa.array(n_docs)]
        return pa.RecordBatch.from_arrays(columns, names=[*GROUP, "term", "n", "n_docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                n, n_docs = counts[lang, source]
                found = set()
                for words in _words(text.as_py()):
                    n.update(words)
                    found.update(words)
                n_docs.update(found)
            if sum(len(n) for n, _ in counts.values()) > HELD_TERMS:
                yield table(counts)
                counts.clear()
        if any(n for n, _ in counts.values()):
            yield table(counts)

    partial = docs.select(*GROUP, "text").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return partial.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _probability(n: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)), exact for any counts."""
    share = f"(cast({n} + 2 as decimal(19, 0)) * {SCALE}) div cast({total} + 2 * {terms} as decimal(19, 0))"
    return F.expr(f"1 + {share}")


def _divergence(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q))."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare_cell(cell: pa.Table) -> pa.Table:
    """Partial divergences of each pair of sources in one cell, the smaller name first.

    Rows are slices: a source, its block, the cell's number of terms, the
    probability of an absent term, and places and probabilities of the others.
    """
    rows = sorted(cell.to_pylist(), key=lambda r: (r["source_block"], r["source"]))
    p = np.empty((len(rows), rows[0]["block_terms"]), np.int64)
    for line, row in zip(p, rows):
        line[:] = row["absent_p"]
        line[row["places"]] = row["ps"]
    blocks = np.array([r["source_block"] for r in rows])
    one_block = rows[0]["first_block"] == rows[0]["second_block"]
    pairs = {"lang": [], "one": [], "other": [], "value": []}
    for i, row in enumerate(rows):
        # Within one block each pair counts once; otherwise only pairs across the blocks do.
        first = i + 1 if one_block else int(np.searchsorted(blocks, row["source_block"], "right"))
        others = p[first:]
        values = ((others - p[i]) ** 2 // (others + p[i])).sum(axis=1)
        pairs["lang"] += [row["lang"]] * len(values)
        pairs["one"] += [row["source"]] * len(values)
        pairs["other"] += [r["source"] for r in rows[first:]]
        pairs["value"] += values.tolist()
    schema = pa.schema([("lang", pa.string()), ("one", pa.string()), ("other", pa.string()), ("value", pa.int64())])
    return pa.table(pairs, schema)


def _block(name: str, size: Column, per_block: int) -> Column:
    """Deals the values of column ``name``, ``size`` in number, over blocks of about ``per_block``."""
    return F.pmod(F.xxhash64(name), F.ceil(size / per_block)).cast("int")


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    ``docs`` has the columns lang, source and text, null counting as empty;
    other columns are ignored and repeated rows each count.  The terms of a
    language are those in at least ``min_docs`` of its documents.  A term that
    occurs n times among N has probability (n + 2) / (N + 2 V) of V terms.

    Part ``pair`` has every other source of the language, ranked by its
    divergence: the sum of (p - q)^2 / (p + q) over all terms, 0 without any.
    Part ``term`` has the ``top_terms`` terms that a source uses more than its
    language does and that diverge most.  Values are in units of 1 / SCALE;
    ties go to the smaller item.  An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*GROUP, "text")])
    counts = materialize(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs")).filter(F.col("n_docs") >= min_docs)
    languages = materialize(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total")), "languages")
    blocked = kept.join(languages, "lang").withColumn("term_block", _block("term", F.col("terms"), TERMS_PER_BLOCK))
    place = F.row_number().over(Window.partitionBy("lang", "term_block").orderBy("term")) - 1
    q = _probability("lang_n", "lang_total", "terms")
    terms = materialize(blocked.select("lang", "term", "term_block", place.alias("place"), q.alias("q")), "terms")

    found = counts.select(*GROUP, "term", "n").join(terms, ["lang", "term"])
    totals = found.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    named = docs.select(*GROUP).distinct()
    sizes = named.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    sources = materialize(
        named.join(totals, GROUP, "left")
        .join(languages.select("lang", "terms"), "lang", "left")
        .join(sizes, "lang")
        .select(
            *GROUP,
            "sources",
            _block("source", F.col("sources"), SOURCES_PER_BLOCK).alias("source_block"),
            F.coalesce("total", F.lit(0)).alias("total"),
            F.coalesce("terms", F.lit(0)).alias("terms"),
        ),
        "sources",
    )
    used = found.join(sources, GROUP).select(*GROUP, "term", "term_block", "place", "q", _probability("n", "total", "terms").alias("p"))
    used = materialize(used, "used-terms")

    best_first = [F.desc("value"), F.asc("item")]
    value = _divergence(F.col("p"), F.col("q")).alias("value")
    above = used.filter(F.col("p") > F.col("q")).select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), value)
    best_terms = top_k_per_group(above, GROUP, best_first, top_terms)
    pairs = _pair_divergences(sources, terms, used).select(*GROUP, F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(*best_first))).union(best_terms)


def _pair_divergences(sources: DataFrame, terms: DataFrame, used: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for each source and every other ``item`` of its language."""
    blocks = terms.groupBy("lang", "term_block").agg(F.count(F.lit(1)).cast("int").alias("block_terms"))
    present = used.groupBy(*GROUP, "term_block").agg(F.collect_list(F.struct("place", "p")).alias("found"))
    # A source without terms in a block has a slice of absent terms; a language without terms has one empty block.
    slices = (
        sources.join(blocks, "lang", "left")
        .select(
            *GROUP,
            "source_block",
            F.ceil(F.col("sources") / SOURCES_PER_BLOCK).cast("int").alias("source_blocks"),
            F.coalesce("term_block", F.lit(0)).alias("term_block"),
            F.coalesce("block_terms", F.lit(0)).alias("block_terms"),
            F.when(F.col("terms") > 0, _probability("0", "total", "greatest(terms, 1)")).otherwise(0).alias("absent_p"),
        )
        .join(present, [*GROUP, "term_block"], "left")
    )
    cells = slices.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1))).select(
        *GROUP,
        "source_block",
        "term_block",
        "block_terms",
        "absent_p",
        F.least("source_block", "partner").alias("first_block"),
        F.greatest("source_block", "partner").alias("second_block"),
        F.coalesce("found.place", F.array().cast("array<int>")).alias("places"),
        F.coalesce("found.p", F.array().cast("array<long>")).alias("ps"),
    )
    partial = cells.groupBy("lang", "first_block", "second_block", "term_block").applyInArrow(
        _compare_cell, "lang string, one string, other string, value long"
    )
    pairs = partial.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both_ways = F.array(
        F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
        F.struct(F.col("other").alias("source"), F.col("one").alias("item")),
    )
    return pairs.select("lang", F.inline(both_ways), "value")
