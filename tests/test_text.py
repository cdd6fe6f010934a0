"""Text operators on small hand-made corpora, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import text as ops

# Made-up corpus; the third line is empty.
CORPUS = [
    "The man, the Moon; the man.",
    "Many mills - don't stop",
    "",
    "apple mills café the",
]


@pytest.fixture()
def lines(spark):
    rows = [(1, i + 1, line) for i, line in enumerate(CORPUS)]
    return spark.createDataFrame(rows, "doc_id long, line_no int, line string")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_stripped_tokens_and_counts(lines):
    tokens = ops.stripped_token_rows(lines)
    counts = as_dict(ops.word_counts(tokens), "word", "n")
    assert ops.token_total(tokens).first()["tokens"] == 14
    assert len(counts) == 10
    assert counts["the"] == 3 and counts["man"] == 2 and counts["mills"] == 2
    assert counts["dont"] == 1 and counts["café"] == 1 and "-" not in counts
    assert sum(counts.values()) == 14


def test_word_tokens_lower_case_unicode(lines):
    counts = as_dict(ops.word_token_counts(lines), "word", "n")
    assert sum(counts.values()) == 15
    assert counts["the"] == 4 and counts["don"] == 1 and counts["t"] == 1 and counts["café"] == 1
    top = ops.top_words(lines, 3).orderBy("rank").collect()
    assert [(r["rank"], r["word"], r["n"]) for r in top] == [(1, "the", 4), (2, "man", 2), (3, "mills", 2)]


def test_initial_and_length_filters(lines):
    tokens = ops.stripped_token_rows(lines)
    assert ops.words_with_initial(tokens).first()["occurrences"] == 6
    five = ops.words_of_length(tokens, 5)
    assert sorted(r["word"] for r in five.collect()) == ["mills", "mills"]
    ranking = ops.word_frequency_ranking(five).collect()
    assert [(r["word"], r["n"], r["rank"]) for r in ranking] == [("mills", 2, 1)]


def test_whitespace_and_symbols(spark):
    # Made-up line with a tab, a no-break space, an information separator,
    # non-ASCII punctuation and Unicode numbers.
    line = "a\tb c\u001fd — ½² x't ¿y"
    df = spark.createDataFrame([(1, 1, line)], "doc_id long, line_no int, line string")
    words = [r["word"] for r in ops.stripped_token_rows(df).collect()]
    assert words == ["a", "b", "c", "d", "—", "½²", "xt", "¿y"]
    wt = sorted(r["word"] for r in ops.word_token_rows(df).collect())
    assert wt == sorted(["a", "b", "c", "d", "½²", "x", "t", "y"])


def test_stop_words_ties_go_to_larger_word(lines):
    tokens = ops.stripped_token_rows(lines)
    one = ops.stop_words(tokens, 0.1).collect()
    assert [(r["word"], r["rank"]) for r in one] == [("the", 1)]
    two = ops.stop_words(tokens, 0.15).orderBy("rank").collect()
    assert [r["word"] for r in two] == ["the", "mills"]
    everything = ops.stop_words(tokens, 5.0)
    assert everything.count() == 10


def test_stop_words_by_vocabulary(lines):
    tokens = ops.stripped_token_rows(lines)
    # 10 distinct words: k = round_half_even(1.0) = 1
    assert [r["word"] for r in ops.stop_words(tokens, 0.1, basis="vocabulary").collect()] == ["the"]


def test_remove_stop_words_keeps_order_repeats_and_empty_lines(lines):
    stop = ops.stop_words(ops.stripped_token_rows(lines), 0.1)
    cleaned = {(r["doc_id"], r["line_no"]): r["cleaned"] for r in ops.remove_stop_words(lines, stop).collect()}
    assert cleaned == {
        (1, 1): "The man Moon man",
        (1, 2): "Many mills dont stop",
        (1, 3): "",
        (1, 4): "apple mills caf",
    }


def test_remove_stop_words_line_of_only_stop_words(spark):
    df = spark.createDataFrame([(1, 1, "the the"), (1, 2, "x the y the")], "doc_id long, line_no int, line string")
    stop = spark.createDataFrame([("the",)], "word string")
    got = {r["line_no"]: r["cleaned"] for r in ops.remove_stop_words(df, stop).collect()}
    assert got == {1: "", 2: "x y"}


def test_bigrams(lines):
    counts = as_dict(ops.bigram_counts(lines), "bigram", "n")
    assert sum(counts.values()) == 12
    assert counts["the|man"] == 2 and counts["mills|"] == 1 and counts["|dont"] == 1
    top = ops.top_bigrams(lines, 1).collect()
    assert [(r["rank"], r["bigram"], r["n"]) for r in top] == [(1, "the|man", 2)]
    without = as_dict(ops.bigram_counts(lines, keep_empty=False), "bigram", "n")
    assert "mills|dont" in without and not any(k.startswith("|") or k.endswith("|") for k in without)


def test_bigram_line_without_space_and_edge_spaces(spark):
    df = spark.createDataFrame([(1, 1, "solo"), (1, 2, " a  b ")], "doc_id long, line_no int, line string")
    got = sorted(r["bigram"] for r in ops.bigram_rows(df).collect())
    assert got == sorted(["|a", "a|", "|b", "b|"])


def test_split_documents(spark):
    docs = spark.createDataFrame([(7, "a\nb\n")], "doc_id long, text string")
    from tidewater.sources.text import split_documents

    got = [(r["line_no"], r["line"]) for r in split_documents(docs).orderBy("line_no").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "")]
