"""Text queries over the ``text_lines`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Beside
each query is DuckDB SQL that states the same result independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.config import materialize
from tidewater.operators import sketches
from tidewater.operators import text as ops
from tidewater.sources.tables import read_line_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, data_dir, "text_lines")


def stripped_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stripped_token_rows(text_lines(spark, data_dir))


# DuckDB statement of the stripped tokens: punctuation deleted, then runs of
# characters that are not Unicode whitespace.
_WS = (
    r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
STRIPPED_TOKENS_CTE = f"""
WITH tok AS (
  SELECT unnest(regexp_extract_all(regexp_replace(line, '[!-/:-@\\[-`{{-~]', '', 'g'),
                                   '[^{_WS}]+')) AS word
  FROM text_lines
)
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` for every stripped token of the corpus."""
    return ops.word_counts(stripped_tokens(spark, data_dir))


WORD_COUNTS_SQL = STRIPPED_TOKENS_CTE + "SELECT word, count(*) AS n FROM tok GROUP BY word"


def token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.token_total(stripped_tokens(spark, data_dir))


TOKEN_TOTAL_SQL = STRIPPED_TOKENS_CTE + "SELECT count(*) AS tokens FROM tok"


def words_starting_with_m(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.words_with_initial(stripped_tokens(spark, data_dir), ("m", "M"))


WORDS_STARTING_WITH_M_SQL = STRIPPED_TOKENS_CTE + """
SELECT count(*) AS occurrences FROM tok WHERE left(word, 1) IN ('m', 'M')
"""


def five_letter_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    five = ops.words_of_length(stripped_tokens(spark, data_dir), 5)
    return ops.token_total(five).withColumnRenamed("tokens", "occurrences")


_FIVE = "length(word) = 5 AND left(word, 1) NOT IN ('A','E','I','O','U','a','e','i','o','u')"

FIVE_LETTER_WORD_COUNT_SQL = STRIPPED_TOKENS_CTE + f"""
SELECT count(*) AS occurrences FROM tok WHERE {_FIVE}
"""


def five_letter_word_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying five-letter words with their counts, rank 1 the rarest."""
    return ops.word_frequency_ranking(ops.words_of_length(stripped_tokens(spark, data_dir), 5))


FIVE_LETTER_WORD_RANKING_SQL = STRIPPED_TOKENS_CTE + f"""
, c AS (SELECT word, count(*) AS n FROM tok WHERE {_FIVE} GROUP BY word)
SELECT word, n, CAST(row_number() OVER (ORDER BY n, word) AS INTEGER) AS rank FROM c
"""


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent words, as many as a tenth of all token occurrences."""
    return ops.stop_words(stripped_tokens(spark, data_dir), 0.1, basis="tokens")


STOP_WORDS_SQL = STRIPPED_TOKENS_CTE + """
, c AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
, r AS (SELECT word, n, row_number() OVER (ORDER BY n DESC, word DESC) AS rank FROM c)
SELECT word, n, rank FROM r
WHERE rank <= (SELECT round_even(0.1 * count(*), 0) FROM tok)
"""


def stop_words_by_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent words, as many as a tenth of the distinct words."""
    return ops.stop_words(stripped_tokens(spark, data_dir), 0.1, basis="vocabulary")


STOP_WORDS_BY_VOCABULARY_SQL = STRIPPED_TOKENS_CTE + """
, c AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
, r AS (SELECT word, n, row_number() OVER (ORDER BY n DESC, word DESC) AS rank FROM c)
SELECT word, n, rank FROM r
WHERE rank <= (SELECT round_even(0.1 * count(*), 0) FROM c)
"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line rewritten without stop words and non-ASCII-alphanumeric characters."""
    lines = text_lines(spark, data_dir)
    stop = ops.stop_words(ops.stripped_token_rows(lines), 0.1, basis="tokens")
    return ops.remove_stop_words(lines, stop)


REMOVE_STOP_WORDS_SQL = STOP_WORDS_SQL.replace("SELECT word, n, rank FROM r\n", ", stop AS (SELECT word FROM r\n", 1).rstrip() + """)
, pieces AS (
  SELECT doc_id, line_no,
         unnest(list_filter(string_split(regexp_replace(line, '[^A-Za-z0-9 ]', '', 'g'), ' '),
                            lambda x: x <> '')) AS word,
         generate_subscripts(list_filter(string_split(regexp_replace(line, '[^A-Za-z0-9 ]', '', 'g'), ' '),
                            lambda x: x <> ''), 1) AS pos
  FROM text_lines
)
, kept AS (
  SELECT doc_id, line_no, string_agg(word, ' ' ORDER BY pos) AS cleaned
  FROM pieces WHERE word NOT IN (SELECT word FROM stop) GROUP BY doc_id, line_no
)
SELECT t.doc_id, t.line_no, coalesce(k.cleaned, '') AS cleaned
FROM text_lines t LEFT JOIN kept k USING (doc_id, line_no)
"""


def _bigram_sql(keep_empty: bool) -> str:
    pieces = "string_split(regexp_replace(lower(line), '[^a-z0-9 ]', '', 'g'), ' ')"
    if not keep_empty:
        pieces = f"list_filter({pieces}, lambda x: x <> '')"
    return f"""
WITH p AS (SELECT {pieces} AS a FROM text_lines)
, b AS (SELECT unnest(list_transform(range(1, len(a)), lambda i: a[i] || '|' || a[i + 1])) AS bigram FROM p)
"""


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bigram_counts(text_lines(spark, data_dir), keep_empty=True)


BIGRAM_COUNTS_SQL = _bigram_sql(True) + "SELECT bigram, count(*) AS n FROM b GROUP BY bigram"


def bigram_counts_without_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bigram_counts(text_lines(spark, data_dir), keep_empty=False)


BIGRAM_COUNTS_WITHOUT_EMPTY_SQL = _bigram_sql(False) + "SELECT bigram, count(*) AS n FROM b GROUP BY bigram"


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_bigrams(text_lines(spark, data_dir), k=5)


TOP_BIGRAMS_SQL = _bigram_sql(True) + """
, c AS (SELECT bigram, count(*) AS n FROM b GROUP BY bigram)
SELECT CAST(rank AS INTEGER) AS rank, bigram, n FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, bigram) AS rank FROM c) WHERE rank <= 5
"""


def word_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_token_counts(text_lines(spark, data_dir))


WORD_TOKENS_CTE = r"""
WITH tok AS (SELECT unnest(regexp_extract_all(lower(line), '[\p{L}\p{N}_]+')) AS word FROM text_lines)
"""

WORD_TOKEN_COUNTS_SQL = WORD_TOKENS_CTE + "SELECT word, count(*) AS n FROM tok GROUP BY word"


def top_ten_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_words(text_lines(spark, data_dir), k=10)


TOP_TEN_WORDS_SQL = WORD_TOKENS_CTE + """
, c AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c) WHERE rank <= 10
"""


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct stripped tokens, within 2%."""
    return sketches.approx_distinct(
        stripped_tokens(spark, data_dir), "word", "distinct_words", sketches.LG_K_FOR_2_PERCENT
    )


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped tokens with at least 0.1% of all occurrences and their counts."""
    return sketches.heavy_hitters(stripped_tokens(spark, data_dir), share=0.001)


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted word index of the documents, written as a table and read back."""
    return materialize(ops.word_index(text_lines(spark, data_dir)), "word_index")


WORD_INDEX_SQL = r"""
WITH w AS (SELECT doc_id, unnest(regexp_extract_all(lower(line), '[\p{L}\p{N}_]+')) AS word FROM text_lines)
, c AS (SELECT doc_id, word, count(*) AS n FROM w GROUP BY ALL)
, d AS (SELECT word, count(*) AS documents FROM c GROUP BY word)
SELECT doc_id, word, n, documents, n * ln((SELECT count(DISTINCT doc_id) FROM text_lines) / documents) AS weight
FROM c JOIN d USING (word)
"""
