"""Access-log sources: raw lines in, typed request rows out.

The input is a table of raw lines ``(file, offset, line)``, one row per line
as read from disk; :func:`read_log_files` builds it from plain text log files.
Parsing is one projection of built-in regex and date functions (no Python
UDF), so it runs inside whole-stage code generation, and a filter or a
projection above it prunes the fields a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.logs import (
    REQUEST_FIELDS,
    log_groups,
    log_groups_text,
    log_time_to_timestamp,
    request_columns,
)
from tidewater.sources.tables import read_text_lines_with_positions



def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of every text log file under ``path`` as ``(file, offset, line)``,
    ``offset`` being the byte offset of the line in its file."""
    return read_text_lines_with_positions(spark, path).select("file", "offset", "line")


def _with_groups(lines: DataFrame, line_col: str) -> DataFrame:
    """Adds ``_g`` (group array or null) and ``_ts`` in staged projections.

    Each stage reads the previous stage's columns, so the regular expression
    runs once per line even where code generation falls back to
    interpretation; the optimizer does not merge projections that would
    repeat an expensive expression.
    """
    line = F.col(line_col)
    staged = lines.withColumn("_gt", log_groups_text(line))
    staged = staged.withColumn("_g", log_groups(line, F.col("_gt"))).drop("_gt")
    return staged.withColumn("_ts", log_time_to_timestamp(F.get(F.col("_g"), 3)))


def parse_access_log(
    lines: DataFrame, line_col: str = "line", keep_line: bool = False, on_error: str = "keep"
) -> DataFrame:
    """One typed row per input line, repeats kept, with ``is_valid``.

    Columns: the input's ``file`` and ``offset`` (when present), then host,
    ident, auth_user, ts (wall clock, offset not applied), utc_offset,
    method, url, protocol, status, bytes and is_valid.  ``keep_line`` also
    keeps the raw line.

    ``on_error`` decides what happens to a line that is not a request:
    ``keep`` returns it with every parsed field null and ``is_valid`` false,
    ``drop`` leaves it out (see :func:`valid_requests`), and ``fail`` stops
    the job with an error naming the line.
    """
    if on_error == "drop":
        return valid_requests(lines, line_col).withColumn("is_valid", F.lit(True))
    if on_error not in ("keep", "fail"):
        raise ValueError(f"on_error must be keep, drop or fail, not {on_error!r}")
    keep = [c for c in ("file", "offset") if c in lines.columns]
    if keep_line:
        keep.append(line_col)
    staged = _with_groups(lines, line_col)
    cols = request_columns(F.col("_g"), F.col("_ts"))
    if on_error == "fail":
        message = F.concat(F.lit("not an access-log request: "), F.col(line_col))
        cols["is_valid"] = F.when(cols["is_valid"], F.lit(True)).otherwise(F.raise_error(message))
    return staged.select(*keep, *[cols[name].alias(name) for name in (*REQUEST_FIELDS, "is_valid")])


def _rows_where(df: DataFrame, condition, columns) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds, as a zero-or-one-row
    generator per input row.

    A plain filter on a parsed column would be pushed below the parsing
    projections with the whole parse copied into it, running the regular
    expression again for every use; filters do not pass through a generator,
    so each line is parsed once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def valid_requests(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The valid rows of :func:`parse_access_log` without ``is_valid``."""
    keep = [c for c in ("file", "offset") if c in lines.columns]
    staged = _with_groups(lines, line_col)
    cols = request_columns(F.col("_g"), F.col("_ts"))
    fields = [F.col(c) for c in keep] + [cols[name].alias(name) for name in REQUEST_FIELDS]
    return _rows_where(staged, cols["is_valid"], fields)


def invalid_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The input rows whose line is not a valid request, exactly as given."""
    staged = _with_groups(lines, line_col)
    return _rows_where(staged, F.col("_ts").isNull(), [F.col(c) for c in lines.columns])


def parse_summary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per file: lines, valid_lines, invalid_lines and repeated_lines.

    ``repeated_lines`` counts rows whose (file, offset) occurred before in the
    same file, that is lines minus distinct offsets.  Rows are first reduced
    per (file, offset) so that a file with many lines never meets a
    distinct-count over all its rows in one task.
    """
    valid = F.col("_ts").isNotNull()
    per_offset = _with_groups(lines, line_col).groupBy("file", "offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(valid).alias("v"),
    )
    return per_offset.groupBy("file").agg(
        F.sum("n").alias("lines"),
        F.sum("v").alias("valid_lines"),
        (F.sum("n") - F.sum("v")).alias("invalid_lines"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_lines"),
    )
