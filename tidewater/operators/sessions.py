"""Sessions: requests of a group split wherever the gap reaches 30 minutes.

A group's request times are ordered; a gap of ``gap_s`` seconds or more
between consecutive requests starts a new session, a smaller gap (zero
included) does not.  A session lasts from its first to its last request.

The obvious plan, a window over each group's requests ordered by time, sends
a whole group to one task; one busy host can issue a large share of all
lines.  This plan never does that:

1. requests are counted per (group, day, second), so equal times collapse
   and a (group, day) holds at most 86,400 rows;
2. each (group, day) is cut into pieces with ``lag`` and a running sum;
3. the pieces of a group are sessionized the same way, ordered by start.
   A group has at most one piece per gap of 30 minutes plus one per active
   day, so this window is bounded by the calendar, not by the data volume,
   and the final grouping reuses its partitioning without another shuffle.

Every step is a built-in aggregate or window, so the work stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import seconds_between
from tidewater.operators.ranking import global_rank, top_k_per_group

SESSION_GAP_S = 30 * 60


def sessionize(
    requests: DataFrame,
    by: Sequence[str] = ("host",),
    ts: str = "ts",
    gap_s: int = SESSION_GAP_S,
    weight: str | None = None,
) -> DataFrame:
    """One row per session: the ``by`` columns, session_start, session_end,
    requests and duration_s (whole seconds).

    ``ts`` must be a ``timestamp_ntz`` (wall clock), so daylight saving and
    the session time zone play no part.  Group columns derived from the time
    (year, month) simply cut sessions at their boundaries.  With ``weight``,
    each input row stands for that many requests (rows already counted per
    group and time).
    """
    keys = list(by)
    count = F.sum(weight) if weight else F.count(F.lit(1))
    per_second = requests.groupBy(*keys, F.to_date(ts).alias("_day"), F.col(ts).alias("_ts")).agg(
        count.alias("_n")
    )

    # 2. pieces within one (group, day)
    in_day = Window.partitionBy(*keys, "_day").orderBy("_ts")
    pieces = (
        per_second.withColumn("_opens", opens_session(F.lag("_ts").over(in_day), F.col("_ts"), gap_s))
        .withColumn("_piece", F.sum("_opens").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_day", "_piece")
        .agg(
            F.min("_ts").alias("_start"),
            F.max("_ts").alias("_end"),
            F.sum("_n").alias("_requests"),
        )
    )

    # 3. sessions over the group's pieces
    in_group = Window.partitionBy(*keys).orderBy("_start")
    sessions = (
        pieces.withColumn("_opens", opens_session(F.lag("_end").over(in_group), F.col("_start"), gap_s))
        .withColumn("_session", F.sum("_opens").over(in_group.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_session")
        .agg(
            F.min("_start").alias("session_start"),
            F.max("_end").alias("session_end"),
            F.sum("_requests").alias("requests"),
        )
    )
    return sessions.select(
        *keys,
        "session_start",
        "session_end",
        "requests",
        seconds_between(F.col("session_start"), F.col("session_end")).alias("duration_s"),
    )


def opens_session(previous_end, start, gap_s: int):
    """1 when a piece or request starting at ``start`` opens a new session."""
    return F.when(previous_end.isNull() | (seconds_between(previous_end, start) >= gap_s), 1).otherwise(0)


def session_totals(
    sessions: DataFrame, by: Sequence[str], last_session: str = "keep"
) -> DataFrame:
    """Per group: ``seconds``, the summed session durations.

    ``last_session`` chooses what happens to the group's last session:
    ``keep`` counts it; ``drop_if_long`` leaves it out when it lasts
    ``SESSION_GAP_S`` or more; ``drop`` never counts it.  A group left with
    nothing scores 0.
    """
    agg = sessions.groupBy(*by).agg(
        F.sum("duration_s").alias("_all"),
        F.max_by("duration_s", "session_start").alias("_last"),
        F.count(F.lit(1)).alias("sessions"),
    )
    if last_session == "keep":
        seconds = F.col("_all")
    elif last_session == "drop_if_long":
        seconds = F.col("_all") - F.when(F.col("_last") >= SESSION_GAP_S, F.col("_last")).otherwise(0)
    elif last_session == "drop":
        seconds = F.col("_all") - F.col("_last")
    else:
        raise ValueError(f"last_session must be keep, drop_if_long or drop, not {last_session!r}")
    return agg.select(*by, "sessions", seconds.alias("seconds"))


def with_year(requests: DataFrame, ts: str = "ts") -> DataFrame:
    return requests.withColumn("year", F.year(ts))


def with_month(requests: DataFrame, ts: str = "ts") -> DataFrame:
    return requests.withColumn("month", F.month(ts))


def yearly_time_on_site(requests: DataFrame, last_session: str = "keep") -> DataFrame:
    """Session seconds and minutes per (host, calendar year); sessions are cut at New Year."""
    sessions = sessionize(with_year(requests), ["host", "year"])
    totals = session_totals(sessions, ["host", "year"], last_session)
    return totals.select("host", "year", "seconds", (F.col("seconds") / 60).alias("minutes"))


def minutes_text(seconds: Column) -> Column:
    """``seconds / 60`` with two decimals followed by `` minutes``."""
    return F.format_string("%.2f minutes", seconds / 60)


def top_visitors_per_year(
    requests: DataFrame, k: int = 10, last_session: str = "keep"
) -> DataFrame:
    """The ``k`` hosts with most session time per year, ties to the smaller host."""
    totals = yearly_time_on_site(requests, last_session)
    ranked = top_k_per_group(totals, ["year"], [F.desc("seconds"), "host"], k)
    return ranked.select(
        "year", "rank", "host", "seconds", minutes_text(F.col("seconds")).alias("minutes")
    )


def monthly_time_on_site(requests: DataFrame, last_session: str = "keep") -> DataFrame:
    """Session seconds per (host, month of year); the same month of different
    years forms one group and sessions are cut at month ends."""
    sessions = sessionize(with_month(requests), ["host", "month"])
    return session_totals(sessions, ["host", "month"], last_session).select(
        "host", "month", "seconds"
    )


def time_on_site_ranking(requests: DataFrame) -> DataFrame:
    """Every (host, month) total in one ranking, longest first; no row is cut."""
    totals = monthly_time_on_site(requests)
    ranked = global_rank(totals, [F.desc("seconds"), "host", "month"])
    return ranked.select("rank", "host", "month", "seconds")


def monthly_time_on_site_as_published(requests: DataFrame) -> DataFrame:
    """Per (host, month of year): seconds without the group's last session,
    and ``published_value``, -60 times those seconds."""
    totals = monthly_time_on_site(requests, last_session="drop")
    return totals.withColumn("published_value", F.col("seconds") * -60)


def peak_visitors(sessions: DataFrame) -> DataFrame:
    """``(day, visitors, peak_at)``: the most sessions on the site in one second of each day, and the first such second.

    A session is there from its first to its last second.  Arrivals and
    departures are added up per second before they meet, so a day's window
    holds at most 86,400 rows, however many visitors it has.
    """
    seconds = "hour({0}) * 3600 + minute({0}) * 60 + second({0})"
    on_days = sessions.select(
        F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))).alias("day"), "session_start", "session_end"
    )
    # On its later days a session is there from midnight; one that stays past midnight does not leave.
    arrives = F.when(F.to_date("session_start") == F.col("day"), F.expr(seconds.format("session_start"))).otherwise(0)
    leaves = F.when(F.to_date("session_end") == F.col("day"), F.expr(seconds.format("session_end")) + 1)
    moves = F.array(F.struct(arrives.alias("second"), F.lit(1).alias("move")), F.struct(leaves.alias("second"), F.lit(-1).alias("move")))
    changes = on_days.select("day", F.inline(moves)).filter("second is not null").groupBy("day", "second").agg(F.sum("move").alias("change"))
    there = changes.withColumn("visitors", F.sum("change").over(Window.partitionBy("day").orderBy("second")))
    peak = there.groupBy("day").agg(F.max("visitors").alias("visitors"), F.min_by("second", F.struct(-F.col("visitors"), "second")).alias("at"))
    time = "make_timestamp_ntz(year(day), month(day), day(day), at div 3600, at div 60 % 60, at % 60)"
    return peak.select("day", "visitors", F.expr(time).alias("peak_at"))
