"""Reading the input tables of a data folder.

Each input table is a Parquet file or folder named ``<table>.parquet`` in a
data folder.  Parquet gives column pruning and filter pushdown at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Session setting: deal the raw lines of text and log tables over this many partitions.
LINE_PARTITIONS = "spark.tidewater.linePartitions"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of raw lines, scanned as it is stored.

    A table in a few large row groups is parsed in as few tasks.  Setting
    ``spark.tidewater.linePartitions`` shuffles the lines into that many
    partitions first; it is worth it only where the scan leaves cores idle.
    """
    lines = read_table(spark, data_dir, name)
    partitions = spark.conf.get(LINE_PARTITIONS, None)
    return lines.repartition(int(partitions)) if partitions else lines


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text files under ``path``.

    Only a newline ends a line.  A carriage return is part of it, also before
    the newline, so lines and their byte lengths are those of the file.
    """
    return spark.read.text(path, lineSep="\n")


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    File stream sources take a folder or a glob; a single-file table becomes
    a stream source through a glob whose last character is a one-letter class.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def text_file_lines(reader_result: DataFrame) -> DataFrame:
    """The ``value`` lines of a text-file read with their file, split start and read order."""
    return reader_result.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
    )


def read_text_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``(file, line_index,
    offset, line)``: its 0-based index and byte offset (UTF-8, one newline
    byte per line) in its file."""
    return with_line_positions(text_file_lines(read_text(spark, path)))


def with_line_positions(lines: DataFrame) -> DataFrame:
    """``(file, line_index, offset, line)`` for lines from :func:`text_file_lines`
    holding whole files.

    Positions are computed in two levels so that no task ever holds a whole
    file: a running sum inside each file split (a split holds the lines that
    start in it, in file order), and a running offset over the per-split
    totals, one row per split.
    """
    raw = lines.select(
        "file",
        "_split",
        F.monotonically_increasing_id().alias("_seq"),
        "line",
        (F.octet_length("line") + 1).alias("_bytes"),
    )
    before = Window.partitionBy("file", "_split").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    local = raw.select(
        "file",
        "_split",
        "line",
        "_bytes",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_local_offset"),
        F.coalesce(F.count(F.lit(1)).over(before), F.lit(0)).alias("_local_index"),
    )
    splits = local.groupBy("file", "_split").agg(
        F.sum("_bytes").alias("_split_bytes"), F.count(F.lit(1)).alias("_split_lines")
    )
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    split_start = splits.select(
        "file",
        "_split",
        F.coalesce(F.sum("_split_bytes").over(earlier), F.lit(0)).alias("_split_offset"),
        F.coalesce(F.sum("_split_lines").over(earlier), F.lit(0)).alias("_split_index"),
    )
    return local.join(split_start, ["file", "_split"]).select(
        "file",
        (F.col("_split_index") + F.col("_local_index")).alias("line_index"),
        (F.col("_split_offset") + F.col("_local_offset")).alias("offset"),
        "line",
    )
