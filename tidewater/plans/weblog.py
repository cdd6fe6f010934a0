"""Access-log queries over the ``weblog_lines`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; nothing
is collected.  Beside each query is DuckDB SQL that states the same result
independently (over views named like the tables); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import materialize, new_work_dir
from tidewater.operators import logs as ops
from tidewater.operators import sessions as sess
from tidewater.operators.paths import page_transitions as transitions
from tidewater.operators.ranking import ranked_lists
from tidewater.operators.search import search_results, searches
from tidewater.operators.sketches import (
    LG_K_FOR_2_PERCENT,
    LG_K_FOR_5_PERCENT,
    approx_distinct,
    approx_distinct_by,
    day_block_sketches,
    distinct_in_periods,
)
from tidewater.plans.text import WORD_INDEX_SQL, word_index
from tidewater.sources.logs import invalid_lines, parse_access_log as parse_lines, parse_summary, valid_requests
from tidewater.sources.tables import read_line_table


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, data_dir, "weblog_lines")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid request rows of the folder's access log."""
    return valid_requests(log_lines(spark, data_dir))


# DuckDB statement of the parser.  RE2 classes are spelled out to match the
# ASCII \S, \s, \w and \d of Java regular expressions.
_S = r"[^ \t\n\x0B\f\r]"
_SP = r"[ \t\n\x0B\f\r]"
_LOG_RE2 = (
    rf'^({_S}+) ({_S}+) ({_S}+) \[([0-9A-Za-z_:/]+{_SP}[+\-][0-9]{{4}})\] '
    rf'"({_S}+) ({_S}+){_SP}*({_S}+)?{_SP}*" ([0-9]{{3}}) ({_S}+)'
)
_TIME_RE2 = (
    r"^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:"
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+\-][0-9]{4}$"
)

PARSED_LOG_CTE = f"""
WITH _m AS (
  SELECT file, "offset", line,
         regexp_matches(line, '{_LOG_RE2}') AS _hit,
         regexp_extract(line, '{_LOG_RE2}',
           ['host','ident','auth_user','t','method','url','protocol','status','bytes']) AS g
  FROM weblog_lines
), _t AS (
  SELECT *, CASE WHEN _hit AND regexp_matches(g.t, '{_TIME_RE2}')
                 THEN try_strptime(substr(g.t, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS _ts
  FROM _m
), parsed AS (
  SELECT file, "offset", line, _ts IS NOT NULL AS is_valid,
    CASE WHEN _ts IS NOT NULL THEN g.host END AS host,
    CASE WHEN _ts IS NOT NULL AND g.ident <> '-' THEN g.ident END AS ident,
    CASE WHEN _ts IS NOT NULL AND g.auth_user <> '-' THEN g.auth_user END AS auth_user,
    _ts AS ts,
    CASE WHEN _ts IS NOT NULL THEN substr(g.t, 22, 5) END AS utc_offset,
    CASE WHEN _ts IS NOT NULL THEN g.method END AS method,
    CASE WHEN _ts IS NOT NULL THEN g.url END AS url,
    CASE WHEN _ts IS NOT NULL AND g.protocol <> '' THEN g.protocol END AS protocol,
    CASE WHEN _ts IS NOT NULL THEN TRY_CAST(g.status AS INTEGER) END AS status,
    CASE WHEN _ts IS NOT NULL AND regexp_matches(g.bytes, '^[+-]?[0-9]+$')
         THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes
  FROM _t
), req AS (SELECT * FROM parsed WHERE is_valid)
"""

# Sessions in DuckDB over a ``_src`` relation: a gap of 1800 s or more opens a session.
def _sessions_sql(keys: str) -> str:
    return f"""
, _g AS (
  SELECT {keys}, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR date_diff('second', lag(ts) OVER w, ts) >= 1800
              THEN 1 ELSE 0 END AS _new
  FROM (SELECT {keys}, ts FROM _src) WINDOW w AS (PARTITION BY {keys} ORDER BY ts)
), _s AS (
  SELECT {keys}, ts, sum(_new) OVER (PARTITION BY {keys} ORDER BY ts
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _sid
  FROM _g
), sess AS (
  SELECT {keys}, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
         date_diff('second', min(ts), max(ts)) AS duration_s
  FROM _s GROUP BY {keys}, _sid
)
"""


# --- parsing -------------------------------------------------------------


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as a typed request row with ``is_valid``."""
    return parse_lines(log_lines(spark, data_dir))


PARSE_ACCESS_LOG_SQL = PARSED_LOG_CTE + """
SELECT file, "offset", host, ident, auth_user, ts, utc_offset, method, url, protocol,
       status, bytes, is_valid FROM parsed
"""


def invalid_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines that are not valid requests: the quarantine."""
    return invalid_lines(log_lines(spark, data_dir))


INVALID_LOG_LINES_SQL = PARSED_LOG_CTE + """
SELECT file, "offset", line FROM parsed WHERE NOT is_valid
"""


def log_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, valid, invalid and repeated (file, offset) lines."""
    return parse_summary(log_lines(spark, data_dir))


LOG_PARSE_SUMMARY_SQL = PARSED_LOG_CTE + """
SELECT file, count(*) AS lines, count(*) FILTER (WHERE is_valid) AS valid_lines,
       count(*) FILTER (WHERE NOT is_valid) AS invalid_lines,
       count(*) - count(DISTINCT "offset") AS repeated_lines
FROM parsed GROUP BY file
"""


# --- hosts and traffic -----------------------------------------------------


def distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_hosts(requests(spark, data_dir))


DISTINCT_HOSTS_SQL = PARSED_LOG_CTE + "SELECT DISTINCT host FROM req"


def distinct_host_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_host_count(requests(spark, data_dir))


DISTINCT_HOST_COUNT_SQL = PARSED_LOG_CTE + "SELECT count(DISTINCT host) AS hosts FROM req"


def distinct_hosts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts, within 2% (DataSketches HLL)."""
    return approx_distinct(requests(spark, data_dir), "host", "hosts", LG_K_FOR_2_PERCENT)


def daily_unique_hosts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts per calendar day, within 5%."""
    return approx_distinct_by(
        requests(spark, data_dir), F.to_date("ts").alias("day"), "host", "hosts", LG_K_FOR_5_PERCENT
    )


def host_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.host_daily_requests(requests(spark, data_dir))


HOST_DAILY_REQUESTS_SQL = PARSED_LOG_CTE + """
SELECT host, CAST(ts AS DATE) AS day, count(*) AS requests FROM req GROUP BY ALL
"""


def host_avg_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.host_avg_daily_requests(requests(spark, data_dir))


HOST_AVG_DAILY_REQUESTS_SQL = PARSED_LOG_CTE + """
SELECT host, count(*) AS requests, count(DISTINCT CAST(ts AS DATE)) AS active_days,
       count(*) / count(DISTINCT CAST(ts AS DATE)) AS avg_daily_requests
FROM req GROUP BY host
"""


def gif_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.requests_by_suffix(requests(spark, data_dir), ".gif")


GIF_REQUEST_COUNT_SQL = PARSED_LOG_CTE + """
SELECT count(*) AS requests FROM req WHERE suffix(lower(url), '.gif')
"""


def error_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.status_counts(requests(spark, data_dir), exclude=(200,))


ERROR_STATUS_COUNTS_SQL = PARSED_LOG_CTE + """
SELECT status, count(*) AS requests FROM req WHERE status <> 200 GROUP BY status
"""


def named_host_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.named_host_daily_requests(requests(spark, data_dir))


_NAMED = r"NOT regexp_matches(host, '^[0-9]{1,3}(\.[0-9]{1,3}){3}$')"

NAMED_HOST_DAILY_REQUESTS_SQL = PARSED_LOG_CTE + f"""
SELECT host, CAST(ts AS DATE) AS day, count(*) AS requests FROM req WHERE {_NAMED} GROUP BY ALL
"""


def busiest_host_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.busiest_host_per_day(requests(spark, data_dir))


BUSIEST_HOST_PER_DAY_SQL = PARSED_LOG_CTE + f"""
, d AS (SELECT host, CAST(ts AS DATE) AS day, count(*) AS requests FROM req WHERE {_NAMED} GROUP BY ALL)
SELECT day, host, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, host) AS _r FROM d)
WHERE _r = 1
"""


# --- images and visits -----------------------------------------------------

_IMAGE_FILTER = (
    "starts_with(lower(url), '/images/newspics') "
    "AND (suffix(lower(url), '.png') OR suffix(lower(url), 'jpg'))"
)
_IMAGE_NAME = r"regexp_extract(lower(url), '[^/\\]*$', 0)"


def image_hits_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.image_hits_per_year(requests(spark, data_dir))


IMAGE_HITS_PER_YEAR_SQL = PARSED_LOG_CTE + f"""
SELECT CAST(year(ts) AS INTEGER) AS year, {_IMAGE_NAME} AS image, count(*) AS hits
FROM req WHERE {_IMAGE_FILTER} GROUP BY ALL
"""


def top_images_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_images_per_year(requests(spark, data_dir), k=10)


TOP_IMAGES_PER_YEAR_SQL = PARSED_LOG_CTE + f"""
, h AS (SELECT CAST(year(ts) AS INTEGER) AS year, {_IMAGE_NAME} AS image, count(*) AS hits
        FROM req WHERE {_IMAGE_FILTER} GROUP BY ALL)
SELECT year, CAST(rank AS INTEGER) AS rank, image, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY hits DESC, image) AS rank FROM h)
WHERE rank <= 10
"""


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.visit_days(requests(spark, data_dir))


VISIT_DAYS_SQL = PARSED_LOG_CTE + "SELECT DISTINCT host, CAST(ts AS DATE) AS day FROM req"


def monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_visits(requests(spark, data_dir))


MONTHLY_VISITS_SQL = PARSED_LOG_CTE + """
SELECT host, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(DISTINCT CAST(ts AS DATE)) AS visit_days,
       host || '-' || year(ts) || '/' || month(ts) AS label
FROM req GROUP BY host, year(ts), month(ts)
"""


def monthly_active_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_active_weekdays(requests(spark, data_dir))


MONTHLY_ACTIVE_WEEKDAYS_SQL = PARSED_LOG_CTE + """
SELECT host, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(DISTINCT dayofweek(ts)) AS weekdays,
       host || '-' || year(ts) || '\\' || (month(ts) - 1) AS label
FROM req GROUP BY host, year(ts), month(ts)
"""


# --- sessions and time on site ---------------------------------------------


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per host: a gap of 30 minutes or more starts a new one."""
    return sess.sessionize(requests(spark, data_dir), ["host"])


SESSIONS_SQL = PARSED_LOG_CTE + ", _src AS (SELECT host, ts FROM req)" + _sessions_sql("host") + """
SELECT host, session_start, session_end, requests, duration_s FROM sess
"""


def yearly_time_on_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.yearly_time_on_site(requests(spark, data_dir))


_YEARLY_SRC = ", _src AS (SELECT host, CAST(year(ts) AS INTEGER) AS year, ts FROM req)"

YEARLY_TIME_ON_SITE_SQL = PARSED_LOG_CTE + _YEARLY_SRC + _sessions_sql("host, year") + """
SELECT host, year, sum(duration_s)::BIGINT AS seconds, sum(duration_s) / 60 AS minutes
FROM sess GROUP BY host, year
"""


def top_visitors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.top_visitors_per_year(requests(spark, data_dir), k=10)


TOP_VISITORS_PER_YEAR_SQL = PARSED_LOG_CTE + _YEARLY_SRC + _sessions_sql("host, year") + """
, t AS (SELECT host, year, sum(duration_s)::BIGINT AS seconds FROM sess GROUP BY host, year)
SELECT year, CAST(rank AS INTEGER) AS rank, host, seconds,
       printf('%.2f minutes', seconds / 60) AS minutes
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY seconds DESC, host) AS rank FROM t)
WHERE rank <= 10
"""


def top_visitors_per_year_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten per year where a group's last session is dropped when it lasts 30 minutes or more."""
    return sess.top_visitors_per_year(requests(spark, data_dir), k=10, last_session="drop_if_long")


TOP_VISITORS_PER_YEAR_AS_PUBLISHED_SQL = PARSED_LOG_CTE + _YEARLY_SRC + _sessions_sql("host, year") + """
, t AS (SELECT host, year,
          (sum(duration_s) - CASE WHEN arg_max(duration_s, session_start) >= 1800
                                  THEN arg_max(duration_s, session_start) ELSE 0 END)::BIGINT AS seconds
        FROM sess GROUP BY host, year)
SELECT year, CAST(rank AS INTEGER) AS rank, host, seconds,
       printf('%.2f minutes', seconds / 60) AS minutes
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY seconds DESC, host) AS rank FROM t)
WHERE rank <= 10
"""


def monthly_time_on_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.monthly_time_on_site(requests(spark, data_dir))


_MONTHLY_SRC = ", _src AS (SELECT host, CAST(month(ts) AS INTEGER) AS month, ts FROM req)"

MONTHLY_TIME_ON_SITE_SQL = PARSED_LOG_CTE + _MONTHLY_SRC + _sessions_sql("host, month") + """
SELECT host, month, sum(duration_s)::BIGINT AS seconds FROM sess GROUP BY host, month
"""


def time_on_site_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.time_on_site_ranking(requests(spark, data_dir))


TIME_ON_SITE_RANKING_SQL = PARSED_LOG_CTE + _MONTHLY_SRC + _sessions_sql("host, month") + """
, t AS (SELECT host, month, sum(duration_s)::BIGINT AS seconds FROM sess GROUP BY host, month)
SELECT row_number() OVER (ORDER BY seconds DESC, host, month) AS rank, host, month, seconds FROM t
"""


def monthly_time_on_site_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.monthly_time_on_site_as_published(requests(spark, data_dir))


MONTHLY_TIME_ON_SITE_AS_PUBLISHED_SQL = PARSED_LOG_CTE + _MONTHLY_SRC + _sessions_sql("host, month") + """
, t AS (SELECT host, month,
          (sum(duration_s) - arg_max(duration_s, session_start))::BIGINT AS seconds
        FROM sess GROUP BY host, month)
SELECT host, month, seconds, -60 * seconds AS published_value FROM t
"""


def host_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: traffic, visit days, first and last request, sessions and session time.

    Both halves start from one count per (host, second): its shuffle is the
    same in both branches, so Spark runs it, and the parse below it, once.
    """
    per_second = requests(spark, data_dir).groupBy("host", "ts").agg(F.count(F.lit(1)).alias("n"))
    daily = per_second.groupBy("host", F.to_date("ts").alias("day")).agg(
        F.sum("n").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    profile = daily.groupBy("host").agg(
        F.sum("n").alias("requests"),
        F.count(F.lit(1)).alias("active_days"),
        F.avg("n").alias("avg_daily_requests"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    per_host = sess.session_totals(sess.sessionize(per_second, ["host"], weight="n"), ["host"])
    return profile.join(per_host, "host").select(
        "host",
        "requests",
        "active_days",
        "avg_daily_requests",
        "first_seen",
        "last_seen",
        "sessions",
        F.col("seconds").alias("session_seconds"),
    )


HOST_ACTIVITY_SUMMARY_SQL = PARSED_LOG_CTE + ", _src AS (SELECT host, ts FROM req)" + _sessions_sql("host") + """
, p AS (SELECT host, count(*) AS requests, count(DISTINCT CAST(ts AS DATE)) AS active_days,
               count(*) / count(DISTINCT CAST(ts AS DATE)) AS avg_daily_requests,
               min(ts) AS first_seen, max(ts) AS last_seen FROM req GROUP BY host)
, s AS (SELECT host, count(*) AS sessions, sum(duration_s)::BIGINT AS session_seconds
        FROM sess GROUP BY host)
SELECT p.*, s.sessions, s.session_seconds FROM p JOIN s USING (host)
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one page follows another within a session."""
    return transitions(requests(spark, data_dir))


PAGE_TRANSITIONS_SQL = PARSED_LOG_CTE + r"""
, _r AS (SELECT DISTINCT host, ts, file, "offset", split_part(url, '?', 1) AS page FROM req)
, _g AS (
  SELECT *, CASE WHEN date_diff('second', lag(ts) OVER w, ts) < 1800 THEN 0 ELSE 1 END AS _new
  FROM _r WINDOW w AS (PARTITION BY host ORDER BY ts, file, "offset")
), _s AS (
  SELECT *, sum(_new) OVER (PARTITION BY host ORDER BY ts, file, "offset" ROWS UNBOUNDED PRECEDING) AS sid FROM _g
), _v AS (
  SELECT lag(page) OVER (PARTITION BY host, sid ORDER BY ts, file, "offset") AS from_page, page AS to_page
  FROM _s WHERE regexp_matches(page, '(^|/)([^/.]*|[^/]*\.(h|H)(t|T)(m|M)(l|L))$')
), _n AS (
  SELECT from_page, to_page, count(*) AS transitions FROM _v WHERE from_page IS NOT NULL GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_page) AS share FROM _n
"""


def monthly_host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new hosts come back in later months."""
    return ops.monthly_host_retention(requests(spark, data_dir))


MONTHLY_HOST_RETENTION_SQL = PARSED_LOG_CTE + """
, m AS (SELECT DISTINCT host, CAST(date_trunc('month', ts) AS DATE) AS month FROM req)
, c AS (SELECT host, min(month) AS cohort FROM m GROUP BY host)
, s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS hosts, cohort_size,
       count(*) / cohort_size AS share
FROM m JOIN c USING (host) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""


# --- written outputs -------------------------------------------------------


def write_requests_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the valid requests split into one folder per month of year under
    the shared checkpoint folder, checks the row count read back, and returns
    the table as read back."""
    from tidewater.plans.jobs import write_requests_by_month as write_job

    out = new_work_dir(spark, "requests_by_month")
    return write_job(spark, log_lines(spark, data_dir), out)


WRITE_REQUESTS_BY_MONTH_SQL = PARSED_LOG_CTE + """
SELECT file, "offset", host, ident, auth_user, ts, utc_offset, method, url, protocol, status,
       bytes, CAST(month(ts) AS INTEGER) AS month FROM req
"""


def site_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, visitors, bandwidth and failures per day, month, year and overall,
    written as a report under the shared checkpoint folder and read back."""
    from tidewater.plans.jobs import write_traffic_report

    return write_traffic_report(requests(spark, data_dir), new_work_dir(spark, "traffic_report"))


SITE_TRAFFIC_REPORT_SQL = PARSED_LOG_CTE + """
, d AS (SELECT CAST(ts AS DATE) AS day, host, bytes, status FROM req)
, p AS (SELECT 'day' AS period, day AS period_start, * FROM d
        UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), * FROM d
        UNION ALL SELECT 'year', CAST(date_trunc('year', day) AS DATE), * FROM d
        UNION ALL SELECT 'all', (SELECT min(day) FROM d), * FROM d)
SELECT period, period_start, count(*) AS requests, count(DISTINCT host) AS hosts,
       CAST(coalesce(sum(bytes), 0) AS DECIMAL(38, 0)) AS bytes, count(*) FILTER (WHERE status <> 200) AS not_ok
FROM p GROUP BY period, period_start
"""


def period_unique_hosts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts of the 30 days that end on each day with a request.

    Summaries of days and of blocks of days are stored first; any periods are
    then answered from them without the log.
    """
    named = requests(spark, data_dir).filter("host is not null")
    stored = materialize(day_block_sketches(named, F.to_date("ts"), "host"), "host_summaries")
    last_day = F.date_from_unix_date("block")
    periods = stored.filter("level = 0").select(F.date_sub(last_day, 29).alias("first_day"), last_day.alias("last_day"))
    return distinct_in_periods(stored, periods, "hosts")


def yearly_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per year: its most requested images, most viewed pages and longest-staying visitors as lists."""
    # Four questions about the same rows: the log is parsed once for all.
    rows = materialize(requests(spark, data_dir).select("host", "ts", "url"), "yearly_requests")
    lists = {
        "images": ops.top_images_per_year(rows, nested=True),
        "pages": ranked_lists(ops.top_pages_per_year(rows), ["year"], ["page", "views"], "pages"),
        "visitors": ranked_lists(sess.top_visitors_per_year(rows), ["year"], ["host", "seconds"], "visitors"),
    }
    years = rows.select(F.year("ts").alias("year")).distinct()
    for name, of_year in lists.items():
        none = F.array().cast(of_year.schema[name].dataType)
        years = years.join(of_year, "year", "left").withColumn(name, F.coalesce(name, none))
    return years


# The entries of all lists, one a row.
YEARLY_TOP_ROWS_SQL = PARSED_LOG_CTE + _YEARLY_SRC + _sessions_sql("host, year") + f"""
, i AS (SELECT year(ts) AS year, {_IMAGE_NAME} AS item, count(*) AS n FROM req WHERE {_IMAGE_FILTER} GROUP BY ALL)
, u AS (SELECT year(ts) AS year, split_part(url, '?', 1) AS item FROM req)
, p AS (SELECT year, item, count(*) AS n FROM u
        WHERE NOT contains(split_part(item, '/', -1), '.') OR lower(item) LIKE '%.html' GROUP BY ALL)
, v AS (SELECT year, host AS item, CAST(sum(duration_s) AS BIGINT) AS n FROM sess GROUP BY ALL)
, every AS (SELECT 'images' AS list, * FROM i UNION ALL SELECT 'pages', * FROM p UNION ALL SELECT 'visitors', * FROM v)
, r AS (SELECT *, row_number() OVER (PARTITION BY list, year ORDER BY n DESC, item) AS rank FROM every)
SELECT CAST(year AS INTEGER) AS year, list, rank, item, n FROM r WHERE rank <= 10
"""


def peak_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most visitors on the site at the same time on each day."""
    return sess.peak_visitors(sess.sessionize(requests(spark, data_dir)))


# The number there can only peak in a second in which a visit starts, or at midnight.
PEAK_VISITORS_SQL = PARSED_LOG_CTE + ", _src AS (SELECT host, ts FROM req)" + _sessions_sql("host") + """
, d AS (SELECT CAST(unnest(generate_series(CAST(session_start AS DATE)::TIMESTAMP, session_end, INTERVAL 1 DAY)) AS DATE) AS day,
               session_start, session_end FROM sess)
, p AS (SELECT day, greatest(session_start, day::TIMESTAMP) AS a, least(session_end, day + INTERVAL 1 DAY - INTERVAL 1 SECOND) AS b FROM d)
, t AS (SELECT day, a, count(*) AS arrived FROM p GROUP BY ALL)
, n AS (SELECT t.day, t.a, sum(t.arrived) OVER w - coalesce((SELECT count(*) FROM p WHERE p.day = t.day AND p.b < t.a), 0) AS visitors
        FROM t WINDOW w AS (PARTITION BY t.day ORDER BY t.a))
SELECT day, CAST(max(visitors) AS BIGINT) AS visitors, arg_min(a, (-visitors, a)) AS peak_at FROM n GROUP BY day
"""


def site_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each search made on the site best."""
    return search_results(searches(requests(spark, data_dir)), word_index(spark, data_dir))


SITE_SEARCH_RESULTS_SQL = PARSED_LOG_CTE + ", idx AS (" + WORD_INDEX_SQL + r""")
, q AS (SELECT DISTINCT list_sort(list_distinct(regexp_extract_all(
          lower(url_decode(replace(split_part(substr(url, 11), '&', 1), '+', ' '))), '[\p{L}\p{N}_]+'))) AS words
        FROM req WHERE starts_with(url, '/search?q='))
, t AS (SELECT array_to_string(words, ' ') AS search, unnest(words) AS word FROM q)
, l AS (SELECT doc_id, sqrt(sum(weight * weight)) AS length FROM idx GROUP BY doc_id)
, s AS (SELECT search, doc_id, round(sum(weight) / any_value(length), 9) AS score
        FROM t JOIN idx USING (word) JOIN l USING (doc_id) GROUP BY search, doc_id)
, r AS (SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
        FROM s WHERE score > 0)
SELECT * FROM r WHERE rank <= 10
"""
