"""Traffic reports over valid request rows.

Every operator takes the valid rows of
:func:`tidewater.sources.logs.parse_access_log` (at least ``host``, ``ts``,
``url`` and ``status`` as needed) and returns a new DataFrame.  Days, years
and months are those of the logged wall-clock time.  All aggregates are hash
aggregates with a map-side partial step, so a host that issues a large share
of all lines is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.logs import is_ipv4_shaped, url_basename
from tidewater.operators.paths import is_page_view, page_of
from tidewater.operators.ranking import ranked_lists, top_k_per_group


def _count(alias: str):
    return F.count(F.lit(1)).alias(alias)


def distinct_hosts(requests: DataFrame) -> DataFrame:
    """Every distinct host, compared exactly (case-sensitive)."""
    return requests.select("host").distinct()


def distinct_host_count(requests: DataFrame) -> DataFrame:
    """One row: ``hosts``, the number of distinct hosts."""
    return distinct_hosts(requests).agg(_count("hosts"))


def host_daily_requests(requests: DataFrame) -> DataFrame:
    """``(host, day, requests)`` for every host and day with a request."""
    return requests.groupBy("host", F.to_date("ts").alias("day")).agg(_count("requests"))


def host_avg_daily_requests(requests: DataFrame) -> DataFrame:
    """Per host: requests, active_days and their quotient avg_daily_requests."""
    daily = host_daily_requests(requests)
    return daily.groupBy("host").agg(
        F.sum("requests").alias("requests"),
        _count("active_days"),
        F.avg("requests").alias("avg_daily_requests"),
    )


def requests_by_suffix(requests: DataFrame, suffix: str = ".gif") -> DataFrame:
    """One row: ``requests`` whose lower-cased url ends with ``suffix``, any status."""
    return requests.filter(F.endswith(F.lower("url"), F.lit(suffix))).agg(_count("requests"))


def status_counts(requests: DataFrame, exclude: Sequence[int] = (200,)) -> DataFrame:
    """``(status, requests)`` for every status code not in ``exclude``."""
    return (
        requests.filter(~F.col("status").isin(*exclude))
        .groupBy("status")
        .agg(_count("requests"))
    )


def named_host_daily_requests(requests: DataFrame) -> DataFrame:
    """:func:`host_daily_requests` leaving out hosts written as IPv4 addresses."""
    return host_daily_requests(requests.filter(~is_ipv4_shaped(F.col("host"))))


def busiest_host_per_day(requests: DataFrame) -> DataFrame:
    """Per day, the named host with most requests; ties to the smaller host."""
    daily = named_host_daily_requests(requests)
    best = top_k_per_group(daily, ["day"], [F.desc("requests"), "host"], 1, "_r")
    return best.select("day", "host", "requests")


def image_hits_per_year(
    requests: DataFrame,
    prefix: str = "/images/newspics",
    suffixes: Sequence[str] = (".png", "jpg"),
) -> DataFrame:
    """``(year, image, hits)`` for image requests at any status.

    An image request has a lower-cased url starting with ``prefix`` and ending
    with one of ``suffixes``; its image is the lower-cased url after the last
    slash or backslash, so equal names in different folders merge.
    """
    url = F.lower("url")
    is_image = F.startswith(url, F.lit(prefix)) & F.exists(
        F.array(*[F.lit(s) for s in suffixes]), lambda s: F.endswith(url, s)
    )
    return (
        requests.filter(is_image)
        .groupBy(F.year("ts").alias("year"), url_basename(url).alias("image"))
        .agg(_count("hits"))
    )


def top_images_per_year(requests: DataFrame, k: int = 10, nested: bool = False, **image_options) -> DataFrame:
    """The ``k`` most requested images of each year, ties to the smaller image.

    ``(year, rank, image, hits)``, or with ``nested`` one row per year whose
    ``images`` are a list of ``(image, hits)`` in rank order.
    """
    hits = image_hits_per_year(requests, **image_options)
    ranked = top_k_per_group(hits, ["year"], [F.desc("hits"), "image"], k)
    return ranked_lists(ranked, ["year"], ["image", "hits"], "images") if nested else ranked.select("year", "rank", "image", "hits")


def top_pages_per_year(requests: DataFrame, k: int = 10) -> DataFrame:
    """``(year, rank, page, views)``: the ``k`` most viewed pages of each year, at any status, ties to the smaller page."""
    page = page_of(F.col("url"))
    views = requests.filter(is_page_view(page)).groupBy(F.year("ts").alias("year"), page.alias("page")).agg(_count("views"))
    return top_k_per_group(views, ["year"], [F.desc("views"), "page"], k).select("year", "rank", "page", "views")


def visit_days(requests: DataFrame) -> DataFrame:
    """``(host, day)`` once for every day a host made a request."""
    return requests.select("host", F.to_date("ts").alias("day")).distinct()


def _monthly(requests: DataFrame, number: Column, alias: str) -> DataFrame:
    """Per (host, year, month), how many values ``number`` takes; it runs from 1 to 31 at most.

    Each value is one bit of an integer, so the values of a month merge before
    and after a single shuffle, and no row travels for each of them.
    """
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), number))
    per_month = requests.groupBy("host", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(bits.alias("bits"))
    return per_month.select("host", "year", "month", F.bit_count("bits").cast("long").alias(alias))


def monthly_visits(requests: DataFrame) -> DataFrame:
    """Distinct visit days per (host, year, month), labelled ``host-year/month``."""
    per_month = _monthly(requests, F.dayofmonth("ts"), "visit_days")
    label = F.concat_ws("", "host", F.lit("-"), "year", F.lit("/"), "month")
    return per_month.withColumn("label", label)


def monthly_active_weekdays(requests: DataFrame) -> DataFrame:
    """Distinct weekdays (at most 7) per (host, year, month).

    ``label`` is ``host-year\\m`` with a backslash and a 0-based month
    (``host-2024\\0`` for January), the key format of this report.
    """
    per_month = _monthly(requests, F.dayofweek("ts"), "weekdays")
    label = F.concat_ws("", "host", F.lit("-"), "year", F.lit("\\"), F.col("month") - 1)
    return per_month.withColumn("label", label)


def host_profile(requests: DataFrame) -> DataFrame:
    """Per host: requests, active_days, avg_daily_requests, first_seen, last_seen."""
    daily = requests.groupBy("host", F.to_date("ts").alias("day")).agg(
        _count("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    return daily.groupBy("host").agg(
        F.sum("n").alias("requests"),
        _count("active_days"),
        F.avg("n").alias("avg_daily_requests"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def requests_with_month(requests: DataFrame) -> DataFrame:
    """Request rows plus ``month``, the month of year of ts (1 to 12)."""
    return requests.withColumn("month", F.month("ts"))


def traffic_report(requests: DataFrame) -> DataFrame:
    """Requests, distinct hosts, bytes and failures per day, month, year and overall.

    Columns: period (``day``, ``month``, ``year`` or ``all``), period_start,
    requests, hosts, bytes and not_ok (status other than 200).  Rows are reduced
    per host and day, then per host and period, before hosts are counted, so no
    task holds the requests or all hosts of a period.
    """
    day = F.to_date("ts")
    sums = ["requests", "bytes", "not_ok"]
    daily = requests.groupBy("host", day.alias("day")).agg(
        _count("requests"),
        F.sum(F.col("bytes").cast("decimal(19,0)")).alias("bytes"),
        F.count_if(F.col("status") != 200).alias("not_ok"),
    )
    starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "year": F.trunc("day", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.array(*[F.struct(F.lit(p).alias("period"), s.alias("start")) for p, s in starts.items()])
    per_host = (
        daily.select("host", "day", *sums, F.inline(periods))
        .groupBy("period", "start", "host")
        .agg(F.min("day").alias("day"), *[F.sum(c).alias(c) for c in sums])
    )
    return per_host.groupBy("period", "start").agg(
        F.min("day").alias("day"), F.count("host").alias("hosts"), *[F.sum(c).alias(c) for c in sums]
    ).select(
        "period",
        F.coalesce("start", "day").alias("period_start"),
        "requests",
        "hosts",
        F.coalesce("bytes", F.lit(0)).cast("decimal(38,0)").alias("bytes"),
        "not_ok",
    )


def monthly_host_retention(requests: DataFrame) -> DataFrame:
    """How many of each month's new hosts come back: ``(cohort, months_later, hosts, cohort_size, share)``.

    A host belongs to the month of its earliest request.  Windows hold one row
    per month.
    """
    active = requests.filter(F.col("host").isNotNull()).groupBy("host", F.trunc("ts", "month").alias("month")).agg(
        _count("requests")
    )
    cohort = F.min("month").over(Window.partitionBy("host"))
    years = F.year("month") - F.year("cohort")
    later = active.withColumn("cohort", cohort).groupBy(
        "cohort", (years * 12 + F.month("month") - F.month("cohort")).alias("months_later")
    ).agg(_count("hosts"))
    # All hosts of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("hosts"))).over(Window.partitionBy("cohort"))
    return later.withColumn("cohort_size", size).withColumn("share", F.col("hosts") / F.col("cohort_size"))
