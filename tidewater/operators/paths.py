"""Paths through a site: which page follows which within a session.

A busy host may never fall silent, so neither a host nor a session fits one
task.  Requests are therefore ordered within half hours.  Two requests of one
half hour are less than a session gap apart, so they share a session.  Only the
first and last requests and page views of each half hour are then ordered per
host, at most 48 rows a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import wall_clock_seconds
from tidewater.operators.sessions import SESSION_GAP_S


def page_of(url: Column) -> Column:
    """The page of a request: its url before the first ``?``."""
    return F.substring_index(url, "?", 1)


def is_page_view(page: Column) -> Column:
    """True for a page whose last part has no dot or ends in ``.html`` in any case."""
    name = F.substring_index(page, "/", -1)
    return ~F.contains(name, F.lit(".")) | F.endswith(F.lower(name), F.lit(".html"))


def page_transitions(requests: DataFrame) -> DataFrame:
    """``(from_page, to_page, transitions, share)`` for pages viewed one after the other in a session.

    ``share`` is the part of all transitions from ``from_page``.  Views are
    ordered by time, file and offset; a line shipped twice counts once.
    """
    page = page_of(F.col("url"))
    seconds = wall_clock_seconds(F.col("ts"))
    views = requests.select(
        "host",
        F.floor(seconds / SESSION_GAP_S).alias("half_hour"),
        seconds.alias("at"),
        F.when(is_page_view(page), F.struct(seconds.alias("at"), "file", "offset", page.alias("page"))).alias("view"),
    ).repartition("host", "half_hour")
    # Both uses read the same shuffled rows, so the log is parsed once.
    pairs = _within_half_hours(views).unionByName(_between_half_hours(views))
    counts = pairs.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))
    # Distinct pairs only: bounded by the pages of the site, not by its traffic.
    total = F.sum("transitions").over(Window.partitionBy("from_page"))
    return counts.withColumn("share", F.col("transitions") / total)


def _within_half_hours(views: DataFrame) -> DataFrame:
    in_order = Window.partitionBy("host", "half_hour").orderBy("view")
    followed = views.filter(F.col("view").isNotNull()).withColumn("previous", F.lag("view").over(in_order))
    # Copies of a line lie next to each other.
    return followed.filter(F.col("previous") != F.col("view")).select(
        F.col("previous.page").alias("from_page"), F.col("view.page").alias("to_page")
    )


def _between_half_hours(views: DataFrame) -> DataFrame:
    ends = views.groupBy("host", "half_hour").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.min("view").alias("first"), F.max("view").alias("last")
    )
    by_time = Window.partitionBy("host").orderBy("half_hour")
    gap = F.col("start") - F.lag("end").over(by_time)
    in_sessions = ends.withColumn("opens", F.when(gap >= SESSION_GAP_S, 1).otherwise(0)).withColumn(
        "session", F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    earlier = Window.partitionBy("host", "session").orderBy("half_hour").rowsBetween(Window.unboundedPreceding, -1)
    return (
        in_sessions.withColumn("previous", F.last("last", ignorenulls=True).over(earlier))
        .filter(F.col("previous").isNotNull() & F.col("first").isNotNull())
        .select(F.col("previous.page").alias("from_page"), F.col("first.page").alias("to_page"))
    )
