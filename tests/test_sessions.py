"""The day-stitched sessionizer against a direct one-pass sessionizer."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators.sessions import sessionize

BASE = dt.datetime(2023, 12, 30, 22, 0, 0)


def direct_sessions(rows, gap=1800):
    by_host = {}
    for host, ts in rows:
        by_host.setdefault(host, []).append(ts)
    out = []
    for host, times in by_host.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() >= gap:
                out.append((host, start, prev, n, int((prev - start).total_seconds())))
                start, n = t, 0
            prev = t
            n += 1
        out.append((host, start, prev, n, int((prev - start).total_seconds())))
    return sorted(out)


# Offsets in seconds from BASE: small steps make sessions run across midnight
# and New Year; repeated offsets give equal timestamps.
steps = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=4 * 86400)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps)
def test_matches_direct_sessionizer(spark, offsets):
    rows = [(h, BASE + dt.timedelta(seconds=s)) for h, s in offsets]
    df = spark.createDataFrame(rows, "host string, ts timestamp_ntz")
    got = sorted(tuple(r) for r in sessionize(df).collect())
    assert got == direct_sessions(rows)


def test_session_spanning_several_days(spark):
    # A host active every 20 minutes for three days forms one session.
    rows = [("busy", BASE + dt.timedelta(minutes=20 * i)) for i in range(3 * 72)]
    rows += [("busy", BASE + dt.timedelta(minutes=20 * 215 + 10)), ("busy", BASE + dt.timedelta(days=10))]
    df = spark.createDataFrame(rows, "host string, ts timestamp_ntz")
    got = sorted(tuple(r) for r in sessionize(df).collect())
    assert got == direct_sessions(rows)
    assert len(got) == 2


def test_exact_gap_splits_and_equal_times_share(spark):
    t0 = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = [("h", t0), ("h", t0), ("h", t0 + dt.timedelta(seconds=1799)), ("h", t0 + dt.timedelta(seconds=3599))]
    df = spark.createDataFrame(rows, "host string, ts timestamp_ntz")
    got = sorted((r["requests"], r["duration_s"]) for r in sessionize(df).collect())
    assert got == [(1, 0), (3, 1799)]


def test_wall_clock_durations_ignore_session_time_zone(spark):
    # Across the spring-forward hour in Los Angeles the wall clock gains an hour.
    rows = [("h", dt.datetime(2024, 3, 10, 1, 50)), ("h", dt.datetime(2024, 3, 10, 2, 10)),
            ("h", dt.datetime(2024, 3, 10, 3, 5))]
    df = spark.createDataFrame(rows, "host string, ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = sorted((r["requests"], r["duration_s"]) for r in sessionize(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == sorted(direct_sessions(rows)[i][3:] for i in range(len(direct_sessions(rows))))
