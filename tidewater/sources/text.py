"""Text sources: documents as ``(doc_id, line_no, line)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_text_lines_with_positions


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path`` as ``(doc_id, line_no, line)``.

    ``doc_id`` is a stable hash of the file path and ``line_no`` the 1-based
    position of the line in its file, computed without putting a whole file
    into one task.
    """
    lines = read_text_lines_with_positions(spark, path)
    return lines.select(
        F.xxhash64("file").alias("doc_id"),
        (F.col("line_index") + 1).cast("int").alias("line_no"),
        "line",
    )


def split_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with a text column split at newlines into ``(doc_id, line_no, line)``."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("line_no", "line"),
    ).withColumn("line_no", (F.col("line_no") + 1).cast("int"))
