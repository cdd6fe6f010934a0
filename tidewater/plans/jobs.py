"""Standalone batch jobs: read an input path, write results to an output path.

Run one with::

    python -m tidewater.plans.jobs <job> <input> <output>
    spark-submit --py-files tidewater.zip tidewater/plans/jobs.py <job> <input> <output>

Inputs may be Parquet tables (a path ending in ``.parquet``) or folders of
plain text files in the format the job reads (log files, text documents,
tab-separated graph files, header CSV price files).  Every job writes with
Spark's parallel writers; outputs are never gathered on the driver, which
only prints small counts.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.config import new_work_dir, remove_own_folder
from tidewater.operators import graph as graph_ops
from tidewater.operators import logs as log_ops
from tidewater.operators import sessions as sess
from tidewater.operators import text as text_ops
from tidewater.plans.quotes import query_quotes
from tidewater.sources import sinks
from tidewater.sources.graph import edge_report, parse_edges, parse_vertices, vertex_line_report
from tidewater.sources.logs import parse_access_log, read_log_files, valid_requests
from tidewater.sources.quotes import load_quotes, read_quote_csv
from tidewater.sources.tables import read_text
from tidewater.sources.text import read_text_files


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _log_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path) if _is_table(path) else read_log_files(spark, path)


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path) if _is_table(path) else read_text_files(spark, path)


def _graph_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path) if _is_table(path) else read_text(spark, path).withColumnRenamed("value", "line")


def _quotes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path) if _is_table(path) else read_quote_csv(spark, path)


def _requests(spark: SparkSession, path: str) -> DataFrame:
    return valid_requests(_log_lines(spark, path))


# --- access logs ------------------------------------------------------------


def ingest_logs(spark: SparkSession, lines: DataFrame, output: str) -> dict:
    """Parses raw lines once, writes ``requests`` (valid rows, partitioned by
    year and month) and ``quarantine`` (invalid lines as given) under
    ``output``, and returns the counts of valid and invalid lines."""
    # Parse once and store, so the request table, the quarantine and the
    # counts all read the same stored rows instead of parsing three times.
    parsed = new_work_dir(spark, "parsed_log")
    parse_access_log(lines, keep_line=True).write.parquet(parsed)
    stored = spark.read.parquet(parsed)
    valid = stored.filter("is_valid").drop("is_valid", "line")
    dated = valid.withColumn("year", F.year("ts")).withColumn("month", F.month("ts"))
    sinks.by_folder(dated, "year", "month").write.mode("overwrite").partitionBy("year", "month").parquet(
        f"{output}/requests"
    )
    stored.filter(~F.col("is_valid")).select("file", "offset", "line").write.mode("overwrite").parquet(
        f"{output}/quarantine"
    )
    counts = stored.agg(F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("invalid")).first()
    remove_own_folder(spark, parsed)
    return {"valid_lines": counts["valid"], "invalid_lines": counts["invalid"]}


def write_requests_by_month(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Writes valid requests with ``month`` as one folder per month of year,
    reads the table back, checks its row count and returns it."""
    rows = log_ops.requests_with_month(valid_requests(lines))
    written = Observation()
    sinks.write_by_month(rows.observe(written, F.count(F.lit(1)).alias("rows")), output)
    back = spark.read.parquet(output)
    expected = written.get["rows"]
    got = back.count()
    if got != expected:
        raise RuntimeError(f"wrote {expected} request rows but read back {got} from {output}")
    return back.select(*rows.columns)


def top_images_per_year_job(spark: SparkSession, input_path: str, output: str) -> None:
    """``year<TAB>rank<TAB>image<TAB>hits`` lines: the ten most requested images per year."""
    top = log_ops.top_images_per_year(_requests(spark, input_path), k=10)
    sinks.write_key_values(top, "year", ["rank", "image", "hits"], output, order_by=["year", "rank"])


def monthly_visits_job(spark: SparkSession, input_path: str, output: str) -> None:
    """``label<TAB>visit_days`` lines, for example ``a.example-2024/1<TAB>3``."""
    visits = log_ops.monthly_visits(_requests(spark, input_path))
    sinks.write_key_values(visits, "label", "visit_days", output)


def monthly_active_weekdays_job(spark: SparkSession, input_path: str, output: str) -> None:
    """``label<TAB>weekdays`` lines split into one folder per month of year."""
    weekdays = log_ops.monthly_active_weekdays(_requests(spark, input_path))
    sinks.write_key_values(weekdays, "label", "weekdays", output, partition_by=["month"])


def top_visitors_job(spark: SparkSession, input_path: str, output: str, last_session: str = "keep") -> None:
    """``year<TAB>host<TAB>NN.NN minutes`` lines, ten per year in rank order."""
    top = sess.top_visitors_per_year(_requests(spark, input_path), k=10, last_session=last_session)
    sinks.write_key_values(top, "year", ["host", "minutes"], output, order_by=["year", "rank"])


def time_on_site_ranking_job(spark: SparkSession, input_path: str, output: str) -> None:
    """``host<TAB>month<TAB>seconds`` lines in rank order, longest first."""
    ranked = sess.time_on_site_ranking(_requests(spark, input_path))
    sinks.write_key_values(ranked, "host", ["month", "seconds"], output, order_by=["rank"])


def monthly_time_on_site_as_published_job(spark: SparkSession, input_path: str, output: str) -> None:
    """``host<TAB>published_value`` lines split into one folder per month of year."""
    totals = sess.monthly_time_on_site_as_published(_requests(spark, input_path))
    sinks.write_key_values(totals, "host", "published_value", output, partition_by=["month"])


def parse_logs_job(spark: SparkSession, input_path: str, output: str) -> None:
    counts = ingest_logs(spark, _log_lines(spark, input_path), output)
    print(json.dumps(counts))


def requests_by_month_job(spark: SparkSession, input_path: str, output: str) -> None:
    back = write_requests_by_month(spark, _log_lines(spark, input_path), output)
    print(json.dumps({"rows": back.count()}))


def write_traffic_report(requests: DataFrame, output: str) -> DataFrame:
    """Replaces ``output`` with the traffic report as header CSV, in order of period, and reads it back."""
    report = log_ops.traffic_report(requests)
    report.orderBy("period", "period_start").write.mode("overwrite").option("header", True).csv(output)
    return requests.sparkSession.read.schema(report.schema).option("header", True).csv(output)


def traffic_report_job(spark: SparkSession, input_path: str, output: str) -> None:
    write_traffic_report(_requests(spark, input_path), output)


# --- text --------------------------------------------------------------------


def word_counts_job(spark: SparkSession, input_path: str, output: str) -> None:
    """Replaces ``output`` with one ``(word, n)`` line per stripped token."""
    counts = text_ops.word_counts(text_ops.stripped_token_rows(_text_lines(spark, input_path)))
    sinks.write_word_counts(counts, output)


def top_ten_words_job(spark: SparkSession, input_path: str, output: str) -> None:
    """``word<TAB>n`` lines for the ten most frequent word tokens, in rank order."""
    top = text_ops.top_words(_text_lines(spark, input_path), k=10)
    sinks.write_key_values(top, "word", "n", output, order_by=["rank"])


def remove_stop_words_job(spark: SparkSession, input_path: str, output: str) -> None:
    """Appends every cleaned line to ``output`` in (doc_id, line_no) order."""
    lines = _text_lines(spark, input_path)
    stop = text_ops.stop_words(text_ops.stripped_token_rows(lines), 0.1)
    cleaned = text_ops.remove_stop_words(lines, stop)
    sinks.append_lines(cleaned, "cleaned", output, order_by=["doc_id", "line_no"])


def word_index_job(spark: SparkSession, input_path: str, output: str) -> None:
    """Replaces ``output`` with the weighted word index of the documents."""
    text_ops.word_index(_text_lines(spark, input_path)).write.mode("overwrite").parquet(output)


# --- prices and graph ----------------------------------------------------------


def quotes_sql_job(spark: SparkSession, sql: str, input_path: str, output: str) -> None:
    """Replaces ``output`` with the result of ``sql`` over the view ``stock`` of all quote rows."""
    query_quotes(_quotes(spark, input_path), sql).write.mode("overwrite").parquet(output)


def load_quotes_job(spark: SparkSession, input_path: str, output: str) -> None:
    """Reads header CSV files with a declared schema, writes the typed rows
    as Parquet, registers them as ``daily_quotes`` and prints problem counts."""
    typed = load_quotes(_quotes(spark, input_path))
    typed.write.mode("overwrite").parquet(output)
    table = spark.read.parquet(output)
    table.createOrReplaceTempView("daily_quotes")
    problems = spark.sql(
        "SELECT coalesce(problem, 'ok') AS problem, count(*) AS n FROM daily_quotes GROUP BY 1"
    )
    print(json.dumps({r["problem"]: r["n"] for r in problems.collect()}))


def read_graph_vertices_job(spark: SparkSession, input_path: str, output: str) -> None:
    """Writes ``(id, title)`` rows to ``output/vertices`` and the line
    problems (no tab, extra fields, repeated ids) to ``output/problems``."""
    lines = _graph_lines(spark, input_path)
    parse_vertices(lines).write.mode("overwrite").parquet(f"{output}/vertices")
    report = vertex_line_report(lines)
    report.write.mode("overwrite").parquet(f"{output}/problems")
    counts = spark.read.parquet(f"{output}/problems").groupBy("problem").count()
    print(json.dumps({r["problem"]: r["count"] for r in counts.collect()}))


def read_graph_edges_job(spark: SparkSession, vertex_path: str, edge_path: str, output: str) -> None:
    """Writes ``(src, dst)`` rows and prints dangling, self-loop and repeated edge counts."""
    edges = parse_edges(_graph_lines(spark, edge_path))
    edges.write.mode("overwrite").parquet(f"{output}/edges")
    stored = spark.read.parquet(f"{output}/edges")
    report = edge_report(stored, parse_vertices(_graph_lines(spark, vertex_path))).first()
    print(json.dumps(report.asDict()))


def connected_components_job(spark: SparkSession, vertex_path: str, edge_path: str, output: str) -> None:
    vertices = parse_vertices(_graph_lines(spark, vertex_path))
    comps = graph_ops.connected_components(vertices, parse_edges(_graph_lines(spark, edge_path)))
    comps.write.mode("overwrite").parquet(output)


JOBS = {
    "parse-logs": parse_logs_job,
    "requests-by-month": requests_by_month_job,
    "top-images-per-year": top_images_per_year_job,
    "monthly-visits": monthly_visits_job,
    "monthly-active-weekdays": monthly_active_weekdays_job,
    "top-visitors-per-year": top_visitors_job,
    "top-visitors-per-year-as-published": lambda s, i, o: top_visitors_job(s, i, o, "drop_if_long"),
    "time-on-site-ranking": time_on_site_ranking_job,
    "monthly-time-on-site-as-published": monthly_time_on_site_as_published_job,
    "traffic-report": traffic_report_job,
    "word-counts": word_counts_job,
    "word-index": word_index_job,
    "top-ten-words": top_ten_words_job,
    "remove-stop-words": remove_stop_words_job,
    "load-quotes": load_quotes_job,
    "read-graph-vertices": read_graph_vertices_job,
}
TWO_INPUT_JOBS = {
    "read-graph-edges": read_graph_edges_job,
    "connected-components": connected_components_job,
    "quotes-sql": quotes_sql_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater.plans.jobs", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted([*JOBS, *TWO_INPUT_JOBS]))
    parser.add_argument("paths", nargs="+", help="what the job reads, then the output path")
    args = parser.parse_args(argv)
    wanted = 3 if args.job in TWO_INPUT_JOBS else 2
    if len(args.paths) != wanted:
        parser.error(f"{args.job} takes {wanted} arguments: " + (("sql input output" if args.job == "quotes-sql" else "vertices edges output") if wanted == 3 else "input output"))
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    if args.job in TWO_INPUT_JOBS:
        TWO_INPUT_JOBS[args.job](spark, *args.paths)
    else:
        input_path, output = args.paths
        JOBS[args.job](spark, input_path, output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
