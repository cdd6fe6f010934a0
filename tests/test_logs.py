"""Access-log parsing and traffic reports on a small hand-made log."""

import datetime as dt

import pytest

from tidewater.operators import logs as ops
from tidewater.operators import sessions as sess
from tidewater.sources.logs import invalid_lines, parse_access_log, parse_summary, valid_requests

# Made-up access log: eight requests and one line that is not a request.
LOG = [
    'a.example.com - - [06/Jan/2020:10:00:00 +0000] "GET /images/newspics/A.PNG HTTP/1.0" 200 10',
    'a.example.com - - [06/Jan/2020:10:29:59 +0000] "GET /images/newspics/x/a.png HTTP/1.0" 304 -',
    'a.example.com - - [06/Jan/2020:10:59:59 +0000] "GET /logo.GIF HTTP/1.0" 200 10',
    'a.example.com - - [13/Jan/2020:09:00:00 +0000] "GET /logo.gif?v=1 HTTP/1.0" 404 -',
    'a.example.com - - [13/Jan/2020:09:20:00 +0000] "GET /images/newspics2/bjpg HTTP/1.0" 200 10',
    'a.example.com - bob [13/Jan/2020:09:40:00 +0000] "GET / HTTP/1.0" 200 10',
    '10.0.0.1 - - [06/Jan/2020:23:50:00 -0400] "GET /" 200 10',
    '10.0.0.1 - - [07/Jan/2020:00:05:00 -0400] "GET / HTTP/1.1" 500 10 "-" "agent"',
    "not a log line",
]


def make_lines(spark, lines, file="edge000/access_log.2020-01"):
    rows, offset = [], 0
    for line in lines:
        rows.append((file, offset, line))
        offset += len(line.encode()) + 1
    return spark.createDataFrame(rows, "file string, offset long, line string")


@pytest.fixture()
def log(spark):
    return make_lines(spark, LOG)


@pytest.fixture()
def req(log):
    return valid_requests(log)


def test_parse(log):
    rows = parse_access_log(log).orderBy("offset").collect()
    assert sum(r["is_valid"] for r in rows) == 8
    bad = rows[-1]
    assert not bad["is_valid"] and bad["host"] is None and bad["ts"] is None
    assert rows[6]["protocol"] is None and rows[6]["url"] == "/"
    assert rows[1]["bytes"] is None and rows[3]["bytes"] is None and rows[0]["bytes"] == 10
    assert rows[5]["auth_user"] == "bob" and rows[0]["ident"] is None
    assert rows[6]["ts"] == dt.datetime(2020, 1, 6, 23, 50) and rows[6]["utc_offset"] == "-0400"
    assert rows[0]["status"] == 200 and rows[0]["method"] == "GET"


def test_invalid_lines_and_summary(spark):
    # Made-up broken lines: an impossible date, hour 24, a long month name,
    # a missing bracket and an empty line; one line is shipped twice.
    lines = [
        'h - - [30/Feb/2020:10:00:00 +0000] "GET / HTTP/1.0" 200 1',
        'h - - [01/Feb/2020:24:00:00 +0000] "GET / HTTP/1.0" 200 1',
        'h - - [01/Sept/2020:10:00:00 +0000] "GET / HTTP/1.0" 200 1',
        'h - - 01/Feb/2020:10:00:00 +0000 "GET / HTTP/1.0" 200 1',
        "",
        'h - - [29/Feb/2020:10:00:00 +0000] "get /a HTTP/1.0" 200 1',
    ]
    df = make_lines(spark, lines)
    df = df.unionByName(df.filter("offset = 0"))
    assert invalid_lines(df).count() == 6
    assert valid_requests(df).first()["method"] == "get"
    summary = parse_summary(df).first()
    assert (summary["lines"], summary["valid_lines"], summary["invalid_lines"], summary["repeated_lines"]) == (7, 1, 6, 1)


def test_hosts_and_days(req):
    assert ops.distinct_host_count(req).first()["hosts"] == 2
    avg = {r["host"]: (r["requests"], r["active_days"], r["avg_daily_requests"]) for r in ops.host_avg_daily_requests(req).collect()}
    assert avg == {"a.example.com": (6, 2, 3.0), "10.0.0.1": (2, 2, 1.0)}
    assert ops.requests_by_suffix(req).first()["requests"] == 1
    busiest = {r["day"]: (r["host"], r["requests"]) for r in ops.busiest_host_per_day(req).collect()}
    assert busiest == {dt.date(2020, 1, 6): ("a.example.com", 3), dt.date(2020, 1, 13): ("a.example.com", 3)}
    status = {r["status"]: r["requests"] for r in ops.status_counts(req).collect()}
    assert status == {304: 1, 404: 1, 500: 1}


def test_busiest_host_tie_goes_to_smaller_host(spark):
    lines = [
        'b.example - - [06/Jan/2020:10:00:00 +0000] "GET / HTTP/1.0" 200 1',
        'a.example - - [06/Jan/2020:11:00:00 +0000] "GET / HTTP/1.0" 200 1',
        'B.example - - [06/Jan/2020:11:00:00 +0000] "GET / HTTP/1.0" 200 1',
        '2001:db8::1 - - [06/Jan/2020:11:00:00 +0000] "GET / HTTP/1.0" 200 1',
        '2001:db8::1 - - [06/Jan/2020:11:00:01 +0000] "GET / HTTP/1.0" 200 1',
        '1.2.3.4 - - [06/Jan/2020:11:00:00 +0000] "GET / HTTP/1.0" 200 1',
        '1.2.3.4 - - [06/Jan/2020:11:00:00 +0000] "GET / HTTP/1.0" 200 1',
        '1.2.3.4 - - [06/Jan/2020:11:00:00 +0000] "GET / HTTP/1.0" 200 1',
    ]
    req = valid_requests(make_lines(spark, lines))
    row = ops.busiest_host_per_day(req).first()
    assert (row["host"], row["requests"]) == ("2001:db8::1", 2)


def test_images(req):
    hits = {(r["year"], r["image"]): r["hits"] for r in ops.image_hits_per_year(req).collect()}
    assert hits == {(2020, "a.png"): 2, (2020, "bjpg"): 1}
    top = [(r["rank"], r["image"]) for r in ops.top_images_per_year(req).orderBy("rank").collect()]
    assert top == [(1, "a.png"), (2, "bjpg")]


def test_visits(req):
    visits = {r["host"]: (r["visit_days"], r["label"]) for r in ops.monthly_visits(req).collect()}
    assert visits == {"a.example.com": (2, "a.example.com-2020/1"), "10.0.0.1": (2, "10.0.0.1-2020/1")}
    weekdays = {r["host"]: (r["weekdays"], r["label"]) for r in ops.monthly_active_weekdays(req).collect()}
    assert weekdays == {"a.example.com": (1, "a.example.com-2020\\0"), "10.0.0.1": (2, "10.0.0.1-2020\\0")}


def test_sessions(req):
    got = sorted((r["host"], r["duration_s"], r["requests"]) for r in sess.sessionize(req).collect())
    assert got == sorted([
        ("a.example.com", 1799, 2), ("a.example.com", 0, 1), ("a.example.com", 2400, 3),
        ("10.0.0.1", 900, 2),
    ])


@pytest.mark.parametrize(
    "mode,a,b",
    [("keep", 4199, 900), ("drop_if_long", 1799, 900), ("drop", 1799, 0)],
)
def test_time_on_site_modes(req, mode, a, b):
    yearly = {r["host"]: r["seconds"] for r in sess.yearly_time_on_site(req, mode).collect()}
    assert yearly == {"a.example.com": a, "10.0.0.1": b}
    top = sess.top_visitors_per_year(req, 10, mode).orderBy("rank").collect()
    assert top[0]["host"] == "a.example.com" and top[0]["rank"] == 1
    assert top[0]["minutes"] == f"{a / 60:.2f} minutes"


def test_published_monthly_value(req):
    got = {r["host"]: (r["seconds"], r["published_value"]) for r in sess.monthly_time_on_site_as_published(req).collect()}
    assert got == {"a.example.com": (1799, -107940), "10.0.0.1": (0, 0)}


def test_ranking_is_total_and_gapless(req):
    ranked = sess.time_on_site_ranking(req).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2]
    assert ranked[0]["host"] == "a.example.com" and ranked[0]["seconds"] == 4199


def test_new_year_cuts_yearly_sessions_but_not_host_sessions(spark):
    lines = [
        'h - - [31/Dec/2023:23:50:00 +0000] "GET / HTTP/1.0" 200 1',
        'h - - [01/Jan/2024:00:10:00 +0000] "GET / HTTP/1.0" 200 1',
    ]
    req = valid_requests(make_lines(spark, lines))
    assert [r["duration_s"] for r in sess.sessionize(req).collect()] == [1200]
    assert sorted(r["seconds"] for r in sess.yearly_time_on_site(req).collect()) == [0, 0]


def test_same_month_of_two_years_pooled(spark):
    lines = [
        'h - - [05/Jan/2024:10:00:00 +0000] "GET / HTTP/1.0" 200 1',
        'h - - [05/Jan/2024:10:10:00 +0000] "GET / HTTP/1.0" 200 1',
        'h - - [05/Jan/2025:10:00:00 +0000] "GET / HTTP/1.0" 200 1',
        'h - - [05/Jan/2025:10:05:00 +0000] "GET / HTTP/1.0" 200 1',
    ]
    req = valid_requests(make_lines(spark, lines))
    rows = sess.monthly_time_on_site(req).collect()
    assert [(r["month"], r["seconds"]) for r in rows] == [(1, 900)]


def test_empty_input(spark):
    req = valid_requests(make_lines(spark, ["garbage"]))
    assert sess.sessionize(req).count() == 0
    assert ops.distinct_host_count(req).first()["hosts"] == 0


def test_on_error_modes(spark, log):
    assert parse_access_log(log, on_error="drop").count() == 8
    assert parse_access_log(log, on_error="keep").count() == 9
    with pytest.raises(Exception, match="not an access-log request"):
        parse_access_log(log, on_error="fail").collect()
    good = make_lines(spark, LOG[:2])
    assert parse_access_log(good, on_error="fail").count() == 2


def test_images_of_a_year_as_a_list(spark):
    # Made-up requests: three images in 2023, none in 2024.
    stamp = dt.datetime(2023, 5, 1)
    urls = ["/images/newspics/b.png"] * 2 + ["/images/newspics/a.png"] * 2 + ["/images/newspics/c.jpg"] * 3
    rows = [(stamp, u) for u in urls] + [(dt.datetime(2024, 1, 1), "/a.html")]
    requests = spark.createDataFrame(rows, "ts timestamp_ntz, url string")
    (only,) = ops.top_images_per_year(requests, k=2, nested=True).collect()
    assert only["year"] == 2023 and [tuple(r) for r in only["images"]] == [("c.jpg", 3), ("a.png", 2)]
