"""Price queries over the ``daily_quotes`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Beside
each query is DuckDB SQL that states the same result independently.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import prices as ops
from tidewater.operators.return_correlations import return_correlations as pair_correlations
from tidewater.sources.quotes import load_quotes as typed_quotes
from tidewater.sources.tables import read_table


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_quotes")


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quote rows with a ``problem`` flag; flagged rows stay."""
    return typed_quotes(quotes(spark, data_dir))


LOAD_QUOTES_SQL = """
SELECT Symbol, Date, Open, High, Low, Close, Adj_Close, Volume,
       CASE WHEN High IS NULL OR Close IS NULL THEN 'null_price'
            WHEN Volume IS NULL THEN 'null_volume' END AS problem
FROM daily_quotes
"""


def high_volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.high_volume_ratio(quotes(spark, data_dir))


HIGH_VOLUME_RATIO_SQL = """
SELECT Symbol, Date, High, Volume, CASE WHEN Volume <> 0 THEN High / Volume END AS HV FROM daily_quotes
"""


def peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.peak_day(quotes(spark, data_dir))


PEAK_DAY_SQL = """
SELECT Symbol, Date, High FROM (
  SELECT Symbol, Date, High, row_number() OVER (PARTITION BY Symbol ORDER BY High DESC, Date) AS r
  FROM daily_quotes WHERE High IS NOT NULL) WHERE r = 1
"""


def average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.average_close(quotes(spark, data_dir))


AVERAGE_CLOSE_SQL = "SELECT Symbol, avg(Close) AS avg_close FROM daily_quotes GROUP BY Symbol"


def volume_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.volume_range(quotes(spark, data_dir))


VOLUME_RANGE_SQL = """
SELECT Symbol, min(Volume) AS min_volume, max(Volume) AS max_volume FROM daily_quotes GROUP BY Symbol
"""


def days_closing_below(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.days_closing_below(quotes(spark, data_dir), 60)


DAYS_CLOSING_BELOW_SQL = """
SELECT Symbol, count(*) FILTER (WHERE Close < 60) AS days FROM daily_quotes GROUP BY Symbol
"""


def high_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.high_volume_correlation(quotes(spark, data_dir))


_BOTH = "FILTER (WHERE High IS NOT NULL AND Volume IS NOT NULL)"
_CORR = f"""CASE WHEN min(High) {_BOTH} < max(High) {_BOTH} AND min(Volume) {_BOTH} < max(Volume) {_BOTH}
     THEN regr_sxy(Volume, High) / sqrt(regr_sxx(Volume, High) * regr_syy(Volume, High)) END"""

HIGH_VOLUME_CORRELATION_SQL = f"SELECT Symbol, {_CORR} AS corr FROM daily_quotes GROUP BY Symbol"


def yearly_high(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.yearly_high(quotes(spark, data_dir))


YEARLY_HIGH_SQL = """
SELECT Symbol, CAST(year(Date) AS INTEGER) AS year, max(High) AS High FROM daily_quotes GROUP BY ALL
"""


def quote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quote_summary(quotes(spark, data_dir), 60)


QUOTE_SUMMARY_SQL = f"""
SELECT Symbol, count(*) AS rows,
       arg_min(Date, (-High, Date)) FILTER (WHERE High IS NOT NULL) AS peak_date,
       max(High) AS peak_high, avg(Close) AS avg_close,
       min(Volume) AS min_volume, max(Volume) AS max_volume,
       count(*) FILTER (WHERE Close < 60) AS days_below_60,
       {_CORR} AS corr
FROM daily_quotes GROUP BY Symbol
"""


# The same questions as SQL over a registered view, for analysts who work in SQL.
QUOTE_QUESTIONS = {
    "peak_day": """
        SELECT Symbol, min_by(Date, struct(-High, Date)) AS Date, max(High) AS High
        FROM stock WHERE High IS NOT NULL GROUP BY Symbol""",
    "average_close": "SELECT Symbol, avg(Close) AS avg_close FROM stock GROUP BY Symbol",
    "volume_range": """
        SELECT Symbol, min(Volume) AS min_volume, max(Volume) AS max_volume FROM stock GROUP BY Symbol""",
    "days_closing_below": """
        SELECT Symbol, count_if(Close < 60) AS days FROM stock GROUP BY Symbol""",
    "high_volume_correlation": """
        SELECT Symbol, CASE WHEN count(DISTINCT High) FILTER (WHERE Volume IS NOT NULL) > 1
                             AND count(DISTINCT Volume) FILTER (WHERE High IS NOT NULL) > 1
                            THEN try_divide(regr_sxy(Volume, High),
                                            sqrt(regr_sxx(Volume, High) * regr_syy(Volume, High))) END AS corr
        FROM stock GROUP BY Symbol""",
    "yearly_high": """
        SELECT Symbol, year(Date) AS year, max(High) AS High FROM stock GROUP BY Symbol, year""",
}


MONTHLY_BARS = """
    SELECT Symbol, year(Date) AS year, month(Date) AS month, count(DISTINCT Date) AS trading_days,
           max(High) AS high, min(Low) AS low, avg(Volume) AS avg_volume
    FROM stock GROUP BY Symbol, year(Date), month(Date)"""


def query_quotes(quotes_df: DataFrame, sql: str) -> DataFrame:
    """The result of any SQL query over ``stock``, which holds every row of ``quotes_df``.

    ``stock`` exists only inside the query, so it hides no view of the session.
    """
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return quotes_df.sparkSession.sql(f"WITH stock AS (SELECT * FROM {{quotes}}) (\n{query}\n)", quotes=quotes_df)


def quotes_caller_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price bars of every instrument, asked for in SQL."""
    return query_quotes(quotes(spark, data_dir), MONTHLY_BARS)


QUOTES_CALLER_SQL_SQL = """
SELECT Symbol, CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month,
       count(DISTINCT Date) AS trading_days, max(High) AS high, min(Low) AS low, avg(Volume) AS avg_volume
FROM daily_quotes GROUP BY ALL
"""


def quote_sql_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price question answered by SQL over a view, side by side with the
    DataFrame answer: one row per (question, Symbol[, year]) with ``matches``
    true when the two answers agree, numbers to nine digits."""
    df = quotes(spark, data_dir)
    frames = {
        "peak_day": ops.peak_day(df),
        "average_close": ops.average_close(df),
        "volume_range": ops.volume_range(df),
        "days_closing_below": ops.days_closing_below(df, 60),
        "high_volume_correlation": ops.high_volume_correlation(df),
        "yearly_high": ops.yearly_high(df),
    }
    out = None
    for question, frame in frames.items():
        keys = ["Symbol", "year"] if "year" in frame.columns else ["Symbol"]
        values = [c for c in frame.columns if c not in keys]
        via_df = frame.select(*keys, F.struct(*values).alias("a"))
        via_sql = query_quotes(df, QUOTE_QUESTIONS[question]).select(*keys, F.struct(*values).alias("b"))
        both = via_df.join(via_sql, keys, "full").select(
            F.lit(question).alias("question"),
            "Symbol",
            (F.col("year") if "year" in keys else F.lit(None).cast("int")).alias("year"),
            F.to_json("a").alias("dataframe_answer"),
            F.to_json("b").alias("sql_answer"),
            reduce(and_, [_agree(F.col(f"a.{v}"), F.col(f"b.{v}"), dict(frame.dtypes)[v]) for v in values]).alias("matches"),
        )
        out = both if out is None else out.unionByName(both)
    return out


def _agree(a: Column, b: Column, dtype: str) -> Column:
    """True for equal values; sums of doubles may differ by their order of addition."""
    if dtype != "double":
        return a.eqNullSafe(b)
    close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b), F.lit(1.0))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def instrument_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, volatility and deepest fall of every instrument."""
    return ops.instrument_risk(quotes(spark, data_dir))


INSTRUMENT_RISK_SQL = """
WITH d AS (SELECT Symbol, Date, max(Close) AS price FROM daily_quotes
           WHERE Close > 0 AND isfinite(Close) GROUP BY ALL)
, r AS (SELECT *, price / lag(price) OVER w - 1 AS ret, 1 - price / max(price) OVER w AS fall
        FROM d WINDOW w AS (PARTITION BY Symbol ORDER BY Date))
SELECT Symbol, min(Date) AS first_date, max(Date) AS last_date, count(*) AS days,
       arg_max(price, Date) / arg_min(price, Date) - 1 AS total_return,
       stddev_samp(ret) AS volatility, max(fall) AS max_drawdown
FROM r GROUP BY Symbol
"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which instruments move together: correlation of daily returns of every pair."""
    return pair_correlations(quotes(spark, data_dir))


RETURN_CORRELATIONS_SQL = """
WITH d AS (SELECT Symbol, Date, max(Close) AS price FROM daily_quotes
           WHERE Close > 0 AND isfinite(Close) GROUP BY ALL)
, r AS (SELECT Symbol, Date, price / lag(price) OVER (PARTITION BY Symbol ORDER BY Date) - 1 AS ret FROM d)
SELECT a.Symbol AS symbol_a, b.Symbol AS symbol_b, count(*) AS days,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS corr
FROM r a JOIN r b ON a.Date = b.Date AND a.Symbol < b.Symbol
WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""
