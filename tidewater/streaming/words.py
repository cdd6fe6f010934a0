"""Running stripped-token counts over text lines arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.config import new_work_dir
from tidewater.operators.text import stripped_token_rows, word_counts
from tidewater.sources.tables import stream_glob, table_path
from tidewater.streaming.common import read_stream, run_counts

TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def run_word_counts(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Counts stripped tokens of the text-line files under ``source``.

    Calling again with the same ``work_dir`` resumes with the files that
    arrived since, and returns the current counts, one row per word.
    """
    lines = read_stream(spark, source, TEXT_LINE_SCHEMA, max_files_per_trigger)
    return run_counts(lines, lambda batch: word_counts(stripped_token_rows(batch)), work_dir, ["word"], WORD_COUNT_SCHEMA)


def streaming_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's ``text_lines`` streamed through :func:`run_word_counts`."""
    source = stream_glob(table_path(data_dir, "text_lines"))
    return run_word_counts(spark, source, new_work_dir(spark, "streaming_word_counts"))
