"""Communities of made-up graphs with known groups."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import communities as steps
from tidewater.operators.communities import communities
from tidewater.plans import graph


def test_dense_groups_are_found_beside_a_hub(spark):
    # Made-up graph: eight groups of 12 pages, few links between them, and a page that all link to.
    rng = random.Random(14)
    group = {f"{i:03}": i // 12 for i in range(96)}
    edges = [(a, b) for a in group for b in group if a != b and rng.random() < (0.5 if group[a] == group[b] else 0.01)]
    edges += [(a, "hub") for a in group] + [("hub", "000"), ("unknown", "001"), ("alone", "alone")]
    vertices = spark.createDataFrame([(v, f"page {v}") for v in [*group, "hub", "alone"]], "id string, title string")
    links = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r for r in communities(vertices, links).collect()}
    assert len(got) == 98 and got["alone"]["community"] == "alone" and got["alone"]["pages"] == 1
    assert all(got[v]["community"] == f"{g * 12:03}" for v, g in group.items())
    again = {r["id"]: r["community"] for r in communities(vertices.repartition(5), links.repartition(7)).collect()}
    assert again == {v: r["community"] for v, r in got.items()}
    assert communities(vertices.limit(0), links).isEmpty()


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_many_join_the_same_community_at_once(spark, monkeypatch, links_per_task):
    # Made-up graph: 40 pages that each link to one page only.
    vertices = spark.createDataFrame([(f"{i:02}", None) for i in range(41)], "id string, title string")
    links = spark.createDataFrame([(f"{i:02}", "00") for i in range(1, 41)], "src string, dst string")
    renamed, calls = steps._renamed, []
    monkeypatch.setattr(steps, "_renamed", lambda *args: calls.append(1) or renamed(*args))
    monkeypatch.setattr(steps, "MOST_ROUNDS", 0)
    monkeypatch.setattr(steps, "LINKS_PER_TASK", links_per_task, raising=False)
    assert {(r["community"], r["pages"]) for r in communities(vertices, links).collect()} == {("00", 41)}
    assert len(calls) <= 60


def test_links_stay_inside_far_more_than_by_chance(spark, test_data_dir):
    path = os.path.join(test_data_dir, "sf0.001")
    found = graph.page_communities(spark, path).select("id", "community").cache()
    ends = graph.edges(spark, path).filter("src <> dst")
    for end in ("src", "dst"):
        ends = ends.join(found.select(F.col("id").alias(end), F.col("community").alias(f"{end}_in")), end)
    inside, total = ends.agg(F.avg((F.col("src_in") == F.col("dst_in")).cast("int")), F.count(F.lit(1))).first()
    shares = [ends.groupBy(f"{end}_in").count().collect() for end in ("src", "dst")]
    by_chance = sum(n / total * dict(shares[1]).get(c, 0) / total for c, n in shares[0])
    assert inside - by_chance > 0.3
