"""Daily price sources: typed quote rows with a per-row problem flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.csv_files import rows_by_header, value_of

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("Symbol", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Adj_Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
    ]
)


def read_quote_csv(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    """Typed quote rows of the header CSV files under ``path``.

    Every value goes to the column that its own file's header names, so files
    may order their columns differently.  A header must name all columns but
    ``Symbol`` and no others, or the read fails.  Files without a ``Symbol``
    column take it from their folder, if that is called ``Symbol=<symbol>``, else
    from ``symbol``.  Missing and unreadable values are null.
    """
    names = QUOTE_SCHEMA.names
    # One field more than there are columns, to notice a header that is too long.
    lines = rows_by_header(spark, path, len(names) + 1, "Symbol string").withColumnRenamed("Symbol", "folder_symbol")
    named = F.filter("header", lambda name: name.isNotNull())
    expected = [F.array(*map(F.lit, sorted(n))) for n in (names, names[1:])]
    fits = F.array_sort(named).isin(*expected)
    problem = F.concat(F.lit("unexpected columns "), F.array_join(named, ","), F.lit(" in "), F.col("file"))
    rows = lines.withColumn("values", F.when(fits, F.col("values")).otherwise(F.raise_error(problem)))

    given = F.coalesce("folder_symbol", F.lit(symbol))
    own = F.when(F.array_contains(named, "Symbol"), value_of("Symbol")).otherwise(given)
    return rows.select(
        own.alias("Symbol"), *[value_of(f.name).try_cast(f.dataType).alias(f.name) for f in QUOTE_SCHEMA.fields[1:]]
    )


def with_problem(quotes: DataFrame) -> DataFrame:
    """Adds ``problem``: 'null_price' when High or Close is null, else
    'null_volume' when Volume is null, else null.  No row is removed."""
    problem = (
        F.when(F.col("High").isNull() | F.col("Close").isNull(), F.lit("null_price"))
        .when(F.col("Volume").isNull(), F.lit("null_volume"))
    )
    return quotes.withColumn("problem", problem)


def load_quotes(quotes: DataFrame) -> DataFrame:
    """Quote rows in the canonical column order with ``problem`` added."""
    return with_problem(quotes.select(*[f.name for f in QUOTE_SCHEMA.fields]))
