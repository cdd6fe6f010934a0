"""Global ranking and top-k helpers against sorting in Python."""

from pyspark.sql import functions as F

from tidewater.operators.ranking import global_rank, top_k, top_k_per_group


def test_global_rank_matches_sort(spark):
    rows = [(i % 7, f"w{(i * 37) % 101:03d}") for i in range(500)]
    df = spark.createDataFrame(rows, "n int, word string").distinct().repartition(5)
    ranked = global_rank(df, [F.desc("n"), F.asc("word")]).collect()
    want = sorted(set(rows), key=lambda r: (-r[0], r[1]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert [(r["n"], r["word"]) for r in got] == want


def test_global_rank_empty(spark):
    df = spark.createDataFrame([], "n int")
    assert global_rank(df, ["n"]).count() == 0


def test_top_k(spark):
    df = spark.createDataFrame([(g, i) for g in "ab" for i in range(30)], "g string, v int")
    per = top_k_per_group(df, ["g"], [F.desc("v")], 3).collect()
    assert sorted((r["g"], r["rank"], r["v"]) for r in per) == [
        ("a", 1, 29), ("a", 2, 28), ("a", 3, 27), ("b", 1, 29), ("b", 2, 28), ("b", 3, 27)
    ]
    best = top_k(df, [F.desc("v"), "g"], 2).collect()
    assert [(r["rank"], r["g"], r["v"]) for r in best] == [(1, "a", 29), (2, "b", 29)]
