"""Price-series statistics per instrument.

Every row counts as given (repeated and restated rows included) and each
``Symbol`` is its own series.  All statistics are single-pass hash
aggregates keyed by Symbol with a map-side partial step, so the work per
task does not depend on how many rows one instrument has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def high_volume_ratio(quotes: DataFrame) -> DataFrame:
    """Symbol, Date, High, Volume and ``HV = High / Volume`` (null for a zero or null volume)."""
    return quotes.select(
        "Symbol", "Date", "High", "Volume", F.try_divide("High", "Volume").alias("HV")
    )


def peak_day_columns() -> dict[str, Column]:
    """Aggregates for the largest High and its earliest date (rows with null High ignored)."""
    high = F.col("High")
    # min_by over (-High, Date): the largest High first, then the earliest date.
    return {
        "peak_high": F.max(high),
        "peak_date": F.min_by(F.when(high.isNotNull(), F.col("Date")), F.when(high.isNotNull(), F.struct(-high, F.col("Date")))),
    }


def correlation(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-null; null for fewer
    than two rows or a constant column (never NaN, never an ANSI error).

    Merged partial sums can leave a constant column a tiny variance, so its
    smallest and largest value tell whether it is constant.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    vary = [F.min(F.when(both, c)) < F.max(F.when(both, c)) for c in (F.col(x), F.col(y))]
    return F.when(vary[0] & vary[1], F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))))


def peak_day(quotes: DataFrame) -> DataFrame:
    """Per Symbol with a non-null High: ``Date`` of the largest ``High`` (earliest on ties)."""
    cols = peak_day_columns()
    return (
        quotes.filter(F.col("High").isNotNull())
        .groupBy("Symbol")
        .agg(cols["peak_date"].alias("Date"), cols["peak_high"].alias("High"))
    )


def average_close(quotes: DataFrame) -> DataFrame:
    """Per Symbol: ``avg_close``, the mean of non-null Close values."""
    return quotes.groupBy("Symbol").agg(F.avg("Close").alias("avg_close"))


def volume_range(quotes: DataFrame) -> DataFrame:
    """Per Symbol: ``min_volume`` and ``max_volume`` (nulls ignored, 0 is a value)."""
    return quotes.groupBy("Symbol").agg(
        F.min("Volume").alias("min_volume"), F.max("Volume").alias("max_volume")
    )


def days_closing_below(quotes: DataFrame, threshold: float = 60) -> DataFrame:
    """Per Symbol: ``days``, rows with Close strictly below ``threshold`` (0 included)."""
    return quotes.groupBy("Symbol").agg(
        F.count_if(F.col("Close") < F.lit(threshold)).alias("days")
    )


def high_volume_correlation(quotes: DataFrame) -> DataFrame:
    """Per Symbol: ``corr``, the Pearson correlation of High and Volume."""
    return quotes.groupBy("Symbol").agg(correlation("High", "Volume").alias("corr"))


def yearly_high(quotes: DataFrame) -> DataFrame:
    """Per (Symbol, year of Date): the largest non-null ``High``."""
    return quotes.groupBy("Symbol", F.year("Date").alias("year")).agg(F.max("High").alias("High"))


def quote_summary(quotes: DataFrame, threshold: float = 60) -> DataFrame:
    """One row per Symbol with every statistic above, computed in a single aggregate."""
    cols = peak_day_columns()
    return quotes.groupBy("Symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        cols["peak_date"].alias("peak_date"),
        cols["peak_high"].alias("peak_high"),
        F.avg("Close").alias("avg_close"),
        F.min("Volume").alias("min_volume"),
        F.max("Volume").alias("max_volume"),
        F.count_if(F.col("Close") < F.lit(threshold)).alias("days_below_60"),
        correlation("High", "Volume").alias("corr"),
    )


def daily_steps(quotes: DataFrame) -> DataFrame:
    """``(Symbol, Date, price, return, drawdown)`` for every priced day of an instrument.

    A day's price is its largest finite Close above 0; days without one are
    skipped.  ``return`` compares it with the priced day before, ``drawdown``
    with the highest price so far.  Windows hold one row a day, however many
    rows an instrument has.
    """
    usable = (F.col("Close") > 0) & (F.col("Close") < float("inf"))
    daily = quotes.filter(usable).groupBy("Symbol", "Date").agg(F.max("Close").alias("price"))
    by_day = Window.partitionBy("Symbol").orderBy("Date")
    return daily.select(
        "Symbol",
        "Date",
        "price",
        (F.col("price") / F.lag("price").over(by_day) - 1).alias("return"),
        (1 - F.col("price") / F.max("price").over(by_day)).alias("drawdown"),
    )


def instrument_risk(quotes: DataFrame) -> DataFrame:
    """Per Symbol: first_date, last_date, days, total_return, volatility and max_drawdown.

    Prices and days are those of :func:`daily_steps`.  ``volatility`` is the
    sample standard deviation of the returns from one priced day to the next,
    null for fewer than two.  ``max_drawdown`` is the deepest fall below an
    earlier high, as a part of that high.
    """
    return daily_steps(quotes).groupBy("Symbol").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        (F.max_by("price", "Date") / F.min_by("price", "Date") - 1).alias("total_return"),
        F.when(F.count("return") > 1, F.stddev_samp("return")).alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )
