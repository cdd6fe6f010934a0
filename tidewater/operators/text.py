"""Text statistics over ``(doc_id, line_no, line)`` rows.

Token rows are made with ``explode`` over built-in regex functions, counted
with hash aggregates that combine map-side (so a very common word is reduced
inside each task), and ranked with :mod:`tidewater.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import (
    ASCII_VOWELS,
    ascii_words,
    bigram_pieces,
    neighbour_pairs,
    stripped_tokens,
    word_tokens,
)
from tidewater.config import materialize
from tidewater.operators.ranking import global_rank, top_k


def _count(alias: str):
    return F.count(F.lit(1)).alias(alias)


# --- token rows ------------------------------------------------------------


def stripped_token_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One ``word`` row per stripped token occurrence (punctuation deleted, case kept)."""
    return lines.select(F.explode(stripped_tokens(F.col(line_col))).alias("word"))


def word_token_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One ``word`` row per lower-cased Unicode word token occurrence."""
    return lines.select(F.explode(word_tokens(F.col(line_col))).alias("word"))


# --- counts over token rows ------------------------------------------------


def word_counts(tokens: DataFrame) -> DataFrame:
    """``(word, n)`` for every distinct token, compared exactly."""
    return tokens.groupBy("word").agg(_count("n"))


def token_total(tokens: DataFrame) -> DataFrame:
    """One row: ``tokens``, the number of token occurrences."""
    return tokens.agg(_count("tokens"))


def words_with_initial(tokens: DataFrame, letters: Sequence[str] = ("m", "M")) -> DataFrame:
    """One row: ``occurrences`` of tokens whose first character is one of ``letters``."""
    return tokens.filter(F.substring("word", 1, 1).isin(*letters)).agg(_count("occurrences"))


def words_of_length(
    tokens: DataFrame, length: int = 5, not_initial: Sequence[str] = ASCII_VOWELS
) -> DataFrame:
    """Tokens of exactly ``length`` code points whose first character is not in ``not_initial``."""
    return tokens.filter(
        (F.char_length("word") == length) & ~F.substring("word", 1, 1).isin(*not_initial)
    )


def word_frequency_ranking(tokens: DataFrame) -> DataFrame:
    """``(word, n, rank)`` for every distinct token, rank 1 the rarest, ties by word."""
    ranked = global_rank(word_counts(tokens), [F.asc("n"), F.asc("word")])
    return ranked.select("word", "n", F.col("rank").cast("int").alias("rank"))


def stop_words(tokens: DataFrame, fraction: float = 0.1, basis: str = "tokens") -> DataFrame:
    """The ``k`` most frequent words as ``(word, n, rank)``.

    ``k`` is ``fraction`` times the number of token occurrences
    (``basis='tokens'``) or of distinct words (``basis='vocabulary'``), rounded
    half to even.  Among equal counts the larger word ranks first.  When k
    exceeds the vocabulary every word is returned.

    k depends on the data and can be as large as the vocabulary, so ranks come
    from :func:`global_rank` (a distributed sort), not from one task's limit.
    The counts are written once, so the corpus is tokenized a single time for
    both k and the ranking.
    """
    counts = materialize(word_counts(tokens), "word_counts")
    if basis == "tokens":
        size = counts.agg(F.sum("n").alias("size"))
    elif basis == "vocabulary":
        size = counts.agg(F.count(F.lit(1)).alias("size"))
    else:
        raise ValueError(f"basis must be 'tokens' or 'vocabulary', not {basis!r}")
    k = size.select(F.bround(F.col("size") * F.lit(fraction), 0).cast("long")).first()[0] or 0
    ranked = global_rank(counts, [F.desc("n"), F.desc("word")])
    return ranked.filter(F.col("rank") <= k).select("word", "n", "rank")


def remove_stop_words(lines: DataFrame, stop: DataFrame, line_col: str = "line") -> DataFrame:
    """``(doc_id, line_no, cleaned)`` for every line, emptied lines included.

    Characters other than ASCII letters, digits and spaces are deleted (tabs
    and no-break spaces glue their neighbours), the rest is split on runs of
    spaces, pieces equal to a stop word (exact, case-sensitive) are dropped,
    and the remaining pieces are joined with single spaces in their order,
    repeats kept.

    The stop set can be as large as the vocabulary, so it is joined rather
    than captured in a closure; adaptive execution broadcasts it only when
    its measured size is under the broadcast threshold.
    """
    pieces = lines.select(
        "doc_id",
        "line_no",
        F.posexplode_outer(ascii_words(F.col(line_col))).alias("pos", "word"),
    )
    # A word repeated in ``stop`` only repeats stop-word rows, which are dropped
    # below, so the stop set needs no de-duplication.
    stop_set = stop.select("word", F.lit(True).alias("_stop"))
    marked = pieces.join(stop_set, "word", "left")
    kept = F.when(
        F.col("word").isNotNull() & F.col("_stop").isNull(), F.struct("pos", "word")
    )
    per_line = marked.groupBy("doc_id", "line_no").agg(
        F.array_sort(F.collect_list(kept)).alias("_kept")
    )
    return per_line.select(
        "doc_id",
        "line_no",
        F.array_join(F.transform("_kept", lambda x: x["word"]), " ").alias("cleaned"),
    )


# --- counts over lines -------------------------------------------------------


def bigram_rows(lines: DataFrame, keep_empty: bool = True, line_col: str = "line") -> DataFrame:
    """One ``bigram`` row per within-line neighbour pair ``first|second``."""
    # The one-element generator keeps the optimizer from copying the clean-up
    # into every use of the pieces.
    pieces = lines.select(F.explode(F.array(bigram_pieces(F.col(line_col), keep_empty))).alias("pieces"))
    return pieces.select(F.explode(neighbour_pairs(F.col("pieces"))).alias("bigram"))


def bigram_counts(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``(bigram, n)`` for every distinct within-line pair."""
    return bigram_rows(lines, keep_empty).groupBy("bigram").agg(_count("n"))


def top_bigrams(lines: DataFrame, k: int = 5, keep_empty: bool = True) -> DataFrame:
    """``(rank, bigram, n)`` for the ``k`` most frequent pairs, ties to the smaller bigram."""
    best = top_k(bigram_counts(lines, keep_empty), [F.desc("n"), F.asc("bigram")], k)
    return best.select("rank", "bigram", "n")


def word_token_counts(lines: DataFrame) -> DataFrame:
    """``(word, n)`` for every lower-cased Unicode word token."""
    return word_counts(word_token_rows(lines))


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, word, n)`` for the ``k`` most frequent word tokens, ties to the smaller word."""
    best = top_k(word_token_counts(lines), [F.desc("n"), F.asc("word")], k)
    return best.select("rank", "word", "n")


def word_index(lines: DataFrame) -> DataFrame:
    """``(doc_id, word, n, documents, weight)`` for every word token of every document.

    ``documents`` counts the documents with the word.  ``weight`` is ``n`` times
    the logarithm of all documents, also those without words, over
    ``documents``: high for words that set a document apart.
    """
    words = lines.select("doc_id", F.explode(word_tokens(F.col("line"))).alias("word"))
    counts = materialize(words.groupBy("doc_id", "word").agg(_count("n")), "document_words")
    # The word comes back as an aggregate, so the join shuffles both sides afresh
    # and can split the partition of a very common word.
    spread = counts.groupBy("word").agg(_count("documents"), F.max("word").alias("_word"))
    size = lines.select("doc_id").distinct().count()
    return counts.join(spread.select(F.col("_word").alias("word"), "documents"), "word").select(
        "doc_id", "word", "n", "documents", (F.col("n") * F.log(F.lit(size) / F.col("documents"))).alias("weight")
    )
