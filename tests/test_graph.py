"""Graph operators on small hand-made graphs."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import graph as ops
from tidewater.operators.click_depth import click_depth
from tidewater.sources.graph import edge_report, parse_edges, parse_vertices, vertex_line_report


def lines(spark, items):
    return spark.createDataFrame([(x,) for x in items], "line string")


@pytest.fixture()
def g(spark):
    v = parse_vertices(lines(spark, [f"{i}\t{t}" for i, t in zip("123456", "ABCDEF")]))
    e = parse_edges(lines(spark, ["1\t2", "1\t2", "3\t2", "2\t3", "4\t5", "5\t5"]))
    return v, e


def test_degrees(g):
    _, e = g
    assert {r["id"]: r["in_degree"] for r in ops.in_degrees(e).collect()} == {"2": 3, "5": 2, "3": 1}
    assert {r["id"]: r["out_degree"] for r in ops.out_degrees(e).collect()} == {"1": 2, "2": 1, "3": 1, "4": 1, "5": 1}
    m = ops.max_degrees(e).first()
    assert (m["max_in_degree"], m["max_out_degree"]) == (3, 2)


def test_top_and_titles(g):
    v, e = g
    top = [(r["rank"], r["id"]) for r in ops.top_in_degree(e, 2).orderBy("rank").collect()]
    assert top == [(1, "2"), (2, "5")]
    titles = sorted((r["id"], r["title"]) for r in ops.top_vertex_titles(v, e, 2).collect())
    assert titles == [("2", "B"), ("5", "E")]
    assert ops.edge_sample(e).count() == 5


def test_components(g):
    v, e = g
    comp = {r["id"]: r["component"] for r in ops.connected_components(v, e).collect()}
    assert comp == {"1": "1", "2": "1", "3": "1", "4": "4", "5": "4", "6": "6"}
    sizes = {r["component"]: (r["vertices"], r["edges"]) for r in ops.component_sizes(v, e).collect()}
    assert sizes == {"1": (3, 4), "4": (2, 2), "6": (1, 0)}


def test_components_long_chain_text_ids_and_unknown_ends(spark):
    n = 1000
    ids = [str(i) for i in range(n)]
    v = parse_vertices(lines(spark, [f"{i}\tt{i}" for i in ids]))
    # A chain through all ids in shuffled order, plus an edge to a vertex that does not exist.
    order = ids[::-1][1::2] + ids[::-1][0::2]
    chain = [f"{a}\t{b}" for a, b in zip(order, order[1:])] + ["5\tmissing"]
    comp = ops.connected_components(v, parse_edges(lines(spark, chain)))
    labels = {r["component"] for r in comp.collect()}
    assert labels == {"0"} and comp.count() == n


SPLIT_EARLY = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def early_splits(spark):
    before = {k: spark.conf.get(k, None) for k in SPLIT_EARLY}
    for k, v in SPLIT_EARLY.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def joins_of(df):
    """The joins of the plan that ran, after all run-time changes."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in final.splitlines() if "SortMergeJoin" in line]


def test_joins_split_a_hub(spark, early_splits):
    # Of 61,000 links, 60,000 end in vertex 0.
    ids = spark.range(1, 61_001, numPartitions=12)
    links = ids.select(F.col("id").alias("u"), F.when(F.col("id") <= 60_000, 0).otherwise(F.col("id") - 1).alias("v"))
    targets = ops._merge_targets(links, 0)
    edges = links.select(F.col("u").cast("string").alias("src"), F.col("v").cast("string").alias("dst"))
    vertices = spark.range(0, 61_001).select(F.col("id").cast("string").alias("id"))
    for joined in (links.join(targets.withColumnRenamed("id", "v"), "v"), ops.known_edges(vertices, edges, "dst")):
        joins = joins_of(joined)
        assert joins and all("skew=true" in j for j in joins)


@pytest.mark.parametrize("at_once", [0, 100, ops.LINKS_PER_TASK])
def test_links_shrink_and_give_the_same_components(spark, monkeypatch, at_once):
    # A path in order, one in no order, a hub, small groups and repeated links.
    path = [(i, i + 1) for i in range(1500)]
    mixed = [(10_000 + i * 7919 % 1500, 10_000 + (i + 1) * 7919 % 1500) for i in range(1499)]
    hub = [(20_000, 20_000 + i) for i in range(1, 900)]
    small = [(30_000 + i, 30_000 + i - i % 4) for i in range(400)]
    want = {**{i: 0 for i in range(1, 1501)}, **{10_000 + i: 10_000 for i in range(1, 1500)}}
    want |= {20_000 + i: 20_000 for i in range(1, 900)} | {30_000 + i: 30_000 + i - i % 4 for i in range(400) if i % 4}
    sizes = []
    merged = ops._merged
    monkeypatch.setattr(ops, "LINKS_PER_TASK", at_once)
    monkeypatch.setattr(ops, "_merged", lambda links, targets: sizes.append(links.count()) or merged(links, targets))
    links = spark.createDataFrame(path + mixed + hub + small + hub[:5], "u long, v long").unionByName(
        spark.createDataFrame([(None, 5), (7, None), (3, 3)], "u long, v long")
    )
    stars = ops.star_links(links).collect()
    assert len(stars) == len(want) and {r["u"]: r["v"] for r in stars} == want
    assert all(later < 0.8 * earlier for earlier, later in zip(sizes, sizes[1:]))


def test_components_text_order_and_no_edges(spark):
    v = parse_vertices(lines(spark, ["9\tnine", "10\tten", "100"]))
    e = parse_edges(lines(spark, ["9\t10"]))
    comp = {r["id"]: r["component"] for r in ops.connected_components(v, e).collect()}
    assert comp == {"9": "10", "10": "10", "100": "100"}
    none = ops.connected_components(v, parse_edges(lines(spark, ["x"])))
    assert {r["id"]: r["component"] for r in none.collect()} == {"9": "9", "10": "10", "100": "100"}


def test_line_parsing_and_reports(spark):
    raw = lines(spark, ["1\tA\r", "2\t\"B\"\textra", "3", "1\tA", "4\t"])
    v = sorted((r["id"], r["title"]) for r in parse_vertices(raw).collect())
    assert v == [("1", "A"), ("1", "A"), ("2", '"B"'), ("3", None), ("4", "")]
    report = sorted((r["problem"], r["id"]) for r in vertex_line_report(raw).collect())
    assert report == [("extra_field", "2"), ("no_tab", "3"), ("repeated_id", "1")]
    e = parse_edges(lines(spark, ["1\t2\r", "1\t2", "2\t2", "2\t9", "nope"]))
    r = edge_report(e, parse_vertices(raw)).first()
    assert (r["edges"], r["dangling_edges"], r["self_loops"], r["repeated_edges"]) == (4, 1, 1, 1)


def test_build_graph_checks_columns(spark, g):
    v, e = g
    graph = ops.build_graph(v, e)
    assert graph.vertices.columns == ["id", "title"] and graph.edges.count() == 6
    with pytest.raises(ValueError, match="lacks columns"):
        ops.build_graph(v.withColumnRenamed("title", "name"), e)


@pytest.mark.parametrize("at_once", [0, 30, ops.LINKS_PER_TASK])
def test_click_depth_in_rounds_and_at_once(spark, monkeypatch, at_once):
    monkeypatch.setattr(ops, "LINKS_PER_TASK", at_once)
    # A path with a shortcut, a way back, a loop, an unknown page on the way and an unreached group.
    path = [(str(i), str(i + 1)) for i in range(12)]
    edges = path + [("0", "5"), ("9", "0"), ("3", "3"), ("2", "x"), ("x", "11"), ("20", "21"), ("20", "4"), ("0", "5")]
    vertices = spark.createDataFrame([(str(i), None) for i in [*range(13), 20, 21]], "id string, title string")
    starts = spark.createDataFrame([("0",), ("x",), ("0",)], "id string")
    got = {r["id"]: r["clicks"] for r in click_depth(vertices, spark.createDataFrame(edges, "src string, dst string"), starts).collect()}
    assert got == {**{str(i): i for i in range(5)}, **{str(i): i - 4 for i in range(5, 13)}, "20": None, "21": None}
