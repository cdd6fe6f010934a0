"""Standalone jobs on raw text inputs write what they promise."""

import json
import os

import pytest

from tidewater.plans import jobs

# Made-up log lines for the job tests, one of them broken.
LOG_TEXT = "\n".join([
    'a.example - - [06/Jan/2020:10:00:00 +0000] "GET /images/newspics/p1.png HTTP/1.0" 200 10',
    'a.example - - [06/Jan/2020:10:10:00 +0000] "GET /x HTTP/1.0" 404 10',
    'b.example - - [07/Feb/2021:10:00:00 +0000] "GET /images/newspics/p1.png HTTP/1.0" 200 10',
    "broken line",
]) + "\n"


def write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w") as fh:
        fh.write(text)


def test_parse_logs_job_on_text_files(spark, scratch, capsys):
    write(f"{scratch}/logs", "access_log.2020-01", LOG_TEXT)
    jobs.parse_logs_job(spark, f"{scratch}/logs", f"{scratch}/out")
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts == {"valid_lines": 3, "invalid_lines": 1}
    requests = spark.read.parquet(f"{scratch}/out/requests")
    assert requests.count() == 3 and set(requests.columns) >= {"year", "month", "host", "offset"}
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    broken_offset = sum(len(line) + 1 for line in LOG_TEXT.split("\n")[:3])
    assert [(r["line"], r["offset"]) for r in quarantine] == [("broken line", broken_offset)]


def test_text_jobs(spark, scratch):
    write(f"{scratch}/docs", "one.txt", "the cat, the dog\n\nthe end\n")
    jobs.word_counts_job(spark, f"{scratch}/docs", f"{scratch}/wc")
    got = sorted(r["value"] for r in spark.read.text(f"{scratch}/wc").collect())
    assert got == ["(cat, 1)", "(dog, 1)", "(end, 1)", "(the, 3)"]
    jobs.top_ten_words_job(spark, f"{scratch}/docs", f"{scratch}/top")
    top = [r["value"] for r in spark.read.text(f"{scratch}/top").collect()]
    assert top[0] == "the\t3"
    jobs.remove_stop_words_job(spark, f"{scratch}/docs", f"{scratch}/clean")
    cleaned = sorted(r["value"] for r in spark.read.text(f"{scratch}/clean").collect())
    assert cleaned == ["", "cat dog", "end"]


def test_quote_and_graph_jobs(spark, scratch, capsys):
    write(f"{scratch}/csv", "q.csv", "Symbol,Date,Open,High,Low,Close,Adj_Close,Volume\nX,2020-01-02,1,2,1,1.5,1.5,10\nX,2020-01-03,1,,1,1.5,1.5,10\n")
    jobs.load_quotes_job(spark, f"{scratch}/csv", f"{scratch}/quotes")
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"ok": 1, "null_price": 1}
    write(f"{scratch}/v", "v.txt", "1\tA\n2\tB\textra\n3\n1\tA\n")
    write(f"{scratch}/e", "e.txt", "1\t2\n2\t9\n1\t1\n1\t2\n")
    jobs.read_graph_vertices_job(spark, f"{scratch}/v", f"{scratch}/gv")
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"extra_field": 1, "no_tab": 1, "repeated_id": 1}
    jobs.read_graph_edges_job(spark, f"{scratch}/v", f"{scratch}/e", f"{scratch}/ge")
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report == {"edges": 4, "dangling_edges": 1, "self_loops": 1, "repeated_edges": 1}


def run_job(spark, scratch, name):
    write(f"{scratch}/logs", "access_log", LOG_TEXT)
    assert jobs.main([name, f"{scratch}/logs", f"{scratch}/out"]) == 0
    return f"{scratch}/out"


@pytest.mark.parametrize(
    "name,lines",
    [
        ("monthly-visits", ["a.example-2020/1\t1", "b.example-2021/2\t1"]),
        ("top-visitors-per-year", ["2020\ta.example\t10.00 minutes", "2021\tb.example\t0.00 minutes"]),
        ("top-visitors-per-year-as-published", ["2020\ta.example\t10.00 minutes", "2021\tb.example\t0.00 minutes"]),
        ("monthly-time-on-site-as-published", ["a.example\t0", "b.example\t0"]),
    ],
)
def test_log_jobs_write_lines(spark, scratch, name, lines):
    out = run_job(spark, scratch, name)
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == lines


def test_requests_by_month_job(spark, scratch, capsys):
    out = run_job(spark, scratch, "requests-by-month")
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"rows": 3}
    assert {r["month"]: r["count"] for r in spark.read.parquet(out).groupBy("month").count().collect()} == {1: 2, 2: 1}


def test_traffic_report_job(spark, scratch):
    out = run_job(spark, scratch, "traffic-report")
    rows = {r["period_start"] + r["period"]: r for r in spark.read.option("header", True).csv(out).collect()}
    assert len(rows) == 2 + 2 + 2 + 1
    assert rows["2020-01-06all"][2:] == ("3", "2", "30", "1")


def test_components_job(spark, scratch):
    write(f"{scratch}/v", "v.txt", "1\tA\n2\tB\n3\tC\n")
    write(f"{scratch}/e", "e.txt", "3\t2\n")
    assert jobs.main(["connected-components", f"{scratch}/v", f"{scratch}/e", f"{scratch}/out"]) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()) == [("1", "A", "1"), ("2", "B", "2"), ("3", "C", "2")]


def test_quotes_sql_job(spark, scratch):
    write(f"{scratch}/csv", "q.csv", "Symbol,Date,Open,High,Low,Close,Adj_Close,Volume\nX,2020-01-02,1,2,1,1.5,1.5,10\nY,2020-01-03,1,7,1,1.5,1.5,10\n")
    spark.range(1).createOrReplaceTempView("stock")
    sql = "WITH high AS (SELECT Symbol, High FROM stock WHERE High > 3) SELECT *, '{}' AS braces FROM high ORDER BY 1; "
    assert jobs.main(["quotes-sql", sql, f"{scratch}/csv", f"{scratch}/out"]) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()] == [("Y", 7.0, "{}")]
    assert spark.table("stock").columns == ["id"]


def test_word_index_job(spark, scratch):
    write(f"{scratch}/docs", "one.txt", "the cat, the dog\n")
    write(f"{scratch}/docs", "two.txt", "The end\n")
    assert jobs.main(["word-index", f"{scratch}/docs", f"{scratch}/out"]) == 0
    rows = {(r["word"], r["n"]): (r["documents"], round(r["weight"], 4)) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert rows == {("the", 2): (2, 0), ("the", 1): (2, 0), ("cat", 1): (1, 0.6931), ("dog", 1): (1, 0.6931), ("end", 1): (1, 0.6931)}
