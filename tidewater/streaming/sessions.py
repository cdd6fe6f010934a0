"""Sessions kept up to date while log lines stream in, at the cost of the new lines.

A new request can only prolong or join sessions within 30 minutes of it.  So a
micro-batch is cut into sessions of its own, the kept sessions of the same hosts
around those times are read, and the two are joined where no gap of 30 minutes
is left.  All other hosts and days stay unread, however late a line comes.

Kept sessions are a log of changes: every micro-batch writes the sessions it
ended (``change`` -1) and made (``change`` 1) to a folder of its own, which a
replayed batch replaces.  Rows lie in folders by the day a session starts, those
lasting into a third day in one for themselves, so few folders are read.  From time
to time the log is added up to a table, from which later runs go on.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.config import new_work_dir
from tidewater.functions.time import seconds_between
from tidewater.operators.ranking import top_k_per_group
from tidewater.operators.sessions import SESSION_GAP_S, minutes_text, opens_session, sessionize
from tidewater.sources.sinks import by_folder
from tidewater.streaming.common import run_until_caught_up
from tidewater.streaming.logs import log_source, valid_stream

# After this many micro-batches the log of changes is added up.
BATCHES_PER_TABLE = 20
TIMES = ["session_start", "session_end"]


class SessionLog:
    """The changing sessions of each group ``by``, kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, by: dict[str, T.DataType]):
        self.spark, self.folder, self.by = spark, folder, list(by)
        self.columns = [*by, *TIMES, "requests"]
        keys = [T.StructField(name, kind) for name, kind in by.items()]
        times = [T.StructField(name, T.TimestampNTZType()) for name in TIMES]
        numbers = [T.StructField("requests", T.LongType()), T.StructField("change", T.IntegerType()), T.StructField("closed", T.IntegerType())]
        self.schema = T.StructType([*keys, *times, *numbers, T.StructField("day", T.DateType())])

    def _marks(self, name: str, columns: str) -> DataFrame:
        """The small table ``name``: one row per finished step, written after the step itself."""
        self.spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(columns).parquet(f"{self.folder}/{name}")

    def changes(self, first: int, last: int) -> DataFrame:
        """What the batches from ``first`` to ``last`` changed."""
        return self._read("changes", [f"batch_id={i}" for i in range(first, last + 1)])

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        root = f"{self.folder}/{name}"
        rows = self.spark.read.schema(self.schema).option("basePath", root).parquet(*[f"{root}/{f}" for f in folders])
        return rows.select(*self.schema.names)

    def sessions(self, last: int, days: Sequence[date] | None = None) -> DataFrame:
        """The sessions after batch ``last``; with ``days``, only those that start on them or last into a third day."""
        through = self._marks("tables", "through_batch long").filter(F.col("through_batch") <= last).agg(F.max("through_batch")).first()[0]
        table = [] if through is None else [f"through_batch={through}"]
        rows = self._read("sessions", table).unionByName(self.changes(0 if through is None else through + 1, last))
        if days is not None:
            rows = rows.filter(F.col("day").isNull() | F.col("day").isin(list(days)))
        return rows.groupBy(*self.columns).agg(F.sum("change").alias("n")).filter("n > 0").drop("n")

    def add(self, requests: DataFrame, batch_id: int) -> None:
        """Takes in the requests of one micro-batch."""
        made = sessionize(requests, self.by).select(*self.columns).persist()
        clock = self._marks("clock", "batch_id long, newest timestamp_ntz").filter(F.col("batch_id") < batch_id)
        before = clock.agg(F.max("newest")).first()[0]
        reach = F.sequence(F.date_sub(F.to_date("session_start"), 2), F.date_add(F.to_date("session_end"), 1))
        # One row per calendar day near a new line.
        near = {r[0] for r in made.select(F.explode(reach)).distinct().collect()}
        newest = max(filter(None, [before, made.agg(F.max("session_end")).first()[0]]), default=None)
        days = near | _days_closed(before, newest)
        kept = self.sessions(batch_id - 1, sorted(days)).persist()
        touched = made.select(*self.by).distinct()
        old = kept.join(touched, self.by, "left_semi")
        # Sessions of other hosts change only by getting closed.
        waiting = kept.filter(_closed(newest) & ~_closed(before)).join(touched, self.by, "left_anti")
        states = [(old, 1, 0), (join_sessions(old.unionByName(made), self.by), 0, 1), (waiting, 1, 1)]
        rows = None
        for sessions, was, now in states:
            part = sessions.select(*self.columns, F.lit(was).alias("was"), F.lit(now).alias("now"))
            rows = part if rows is None else rows.unionByName(part)
        change = rows.groupBy(*self.columns).agg(F.max("was").alias("was"), F.max("now").alias("now"))
        closed = F.when(_closed(newest), F.col("now")).otherwise(0) - F.when(_closed(before), F.col("was")).otherwise(0)
        changed = change.select(*self.columns, (F.col("now") - F.col("was")).alias("change"), closed.alias("closed"))
        self._write(changed.filter("change <> 0 or closed <> 0"), "changes", f"batch_id={batch_id}")
        if newest:
            row = self.spark.createDataFrame([(batch_id, newest)], "batch_id long, newest timestamp_ntz")
            row.coalesce(1).write.mode("append").parquet(f"{self.folder}/clock")
        made.unpersist()
        kept.unpersist()

    def _write(self, rows: DataFrame, name: str, folder: str) -> None:
        lasting = F.datediff("session_end", "session_start") > 1
        dated = rows.withColumn("day", F.when(~lasting, F.to_date("session_start")))
        by_folder(dated, "day").write.mode("overwrite").partitionBy("day").parquet(f"{self.folder}/{name}/{folder}")

    def add_up(self, last: int) -> None:
        """Writes the sessions after batch ``last`` as a table, if many batches have come since the one before."""
        tables = self._marks("tables", "through_batch long")
        through = tables.agg(F.max("through_batch")).first()[0]
        if last - (-1 if through is None else through) >= BATCHES_PER_TABLE:
            whole = self.sessions(last).withColumn("change", F.lit(1)).withColumn("closed", F.lit(0))
            self._write(whole, "sessions", f"through_batch={last}")
            self.spark.createDataFrame([(last,)], "through_batch long").write.mode("append").parquet(f"{self.folder}/tables")

    def newest(self) -> tuple[int, datetime | None]:
        """The last batch taken in and the time of the newest request."""
        last, newest = self._marks("clock", "batch_id long, newest timestamp_ntz").agg(F.max("batch_id"), F.max("newest")).first()
        return -1 if last is None else last, newest


def join_sessions(sessions: DataFrame, by: Sequence[str]) -> DataFrame:
    """``sessions`` of each group joined wherever less than 30 minutes lie between them.

    They may overlap.  Sessions of a group are at least 30 minutes apart, so
    the window holds few rows for each day, whatever the number of requests.
    """
    order = Window.partitionBy(*by).orderBy(*TIMES)
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = sessions.withColumn("_opens", opens_session(reached, F.col("session_start"), SESSION_GAP_S)).withColumn(
        "_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return joined.groupBy(*by, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("requests").alias("requests")
    ).drop("_session")


def _closed(newest: datetime | None) -> Column:
    """Whether a session ended 30 minutes or more before the newest request."""
    return F.lit(False) if newest is None else F.col("session_end") <= F.lit(str(newest - timedelta(seconds=SESSION_GAP_S))).cast("timestamp_ntz")


def _days_closed(before: datetime | None, newest: datetime | None) -> set[date]:
    """The days on which a session can start that the clock closes by moving on."""
    if newest is None or before is None or before == newest:
        return set()
    first = (before - timedelta(seconds=SESSION_GAP_S)).date() - timedelta(days=1)
    return {first + timedelta(days=i) for i in range((newest.date() - first).days + 1)}


def run_session_log(
    spark: SparkSession, source: str, work_dir: str, by_year: bool = False, max_files_per_trigger: int | None = None
) -> SessionLog:
    """Takes in all log lines that have arrived; resumable from ``work_dir``."""
    log = SessionLog(spark, f"{work_dir}/log", {"host": T.StringType(), **({"year": T.IntegerType()} if by_year else {})})
    stream = valid_stream(spark, source, max_files_per_trigger)
    if by_year:
        stream = stream.withColumn("year", F.year("ts"))
    run_until_caught_up(stream.select(*log.by, "ts"), f"{work_dir}/checkpoint", log.add, output_mode="append")
    return log


def run_sessions(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Brings the sessions up to date and returns all closed ones.

    A session is closed once the newest request is 30 minutes past its end.
    In ``work_dir/log/changes``, ``closed`` is 1 for a session that closed in a
    micro-batch and -1 for one withdrawn because a late line changed it.
    """
    log = run_session_log(spark, source, work_dir, max_files_per_trigger=max_files_per_trigger)
    last, newest = log.newest()
    log.add_up(last)
    return _with_duration(log.sessions(last).filter(_closed(newest)))


def _with_duration(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("duration_s", seconds_between(F.col("session_start"), F.col("session_end")))


def streaming_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_sessions(spark, log_source(data_dir), new_work_dir(spark, "sessions"))


def run_top_visitors(
    spark: SparkSession, source: str, work_dir: str, k: int = 10, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The ``k`` hosts per year with most session time over all lines so far, open sessions included."""
    log = run_session_log(spark, source, work_dir, True, max_files_per_trigger)
    last, _ = log.newest()
    log.add_up(last)
    totals = _with_duration(log.sessions(last)).groupBy("host", "year").agg(F.sum("duration_s").alias("seconds"))
    ranked = top_k_per_group(totals, ["year"], [F.desc("seconds"), "host"], k)
    return ranked.select("year", "rank", "host", "seconds", minutes_text(F.col("seconds")).alias("minutes"))


def streaming_top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_top_visitors(spark, log_source(data_dir), new_work_dir(spark, "top_visitors"))
