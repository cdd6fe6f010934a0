"""Directed-graph analytics on ``vertices (id, title)`` and ``edges (src, dst)``.

Ids are text and compare in code-point order.  The graph is a multigraph:
parallel edges and self-loops count, and edges need not end at a vertex,
except in components, which only follow edges between known vertices.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import materialize, new_work_dir, remove_own_folder
from tidewater.operators.ranking import top_k

# So many links at most are joined by one task; they take about 100 MB there.
LINKS_PER_TASK = 250_000


class Graph(NamedTuple):
    """A directed multigraph: ``vertices (id, title)`` and ``edges (src, dst)``."""

    vertices: DataFrame
    edges: DataFrame


def build_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Pairs vertex and edge tables after checking their column names.

    No de-duplication and no check that edge endpoints exist: parallel edges,
    self-loops and dangling endpoints are part of the data.
    """
    for name, df, needed in (("vertices", vertices, ("id", "title")), ("edges", edges, ("src", "dst"))):
        missing = [c for c in needed if c not in df.columns]
        if missing:
            raise ValueError(f"{name} lacks columns {missing}; it has {df.columns}")
    return Graph(vertices.select("id", "title"), edges.select("src", "dst"))


def _count(alias: str):
    return F.count(F.lit(1)).alias(alias)


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)`` for every id that ends an edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(_count("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` for every id that starts an edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(_count("out_degree"))


def max_degrees(edges: DataFrame) -> DataFrame:
    """One row: ``max_in_degree`` and ``max_out_degree`` (values, not vertices).

    Both degrees come from one aggregate over edge ends tagged by direction,
    so the edges are shuffled once.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("incoming"), F.col("dst").alias("id")),
                F.struct(F.lit(False).alias("incoming"), F.col("src").alias("id")),
            )
        ).alias("e")
    ).select("e.incoming", "e.id")
    degrees = ends.groupBy("incoming", "id").agg(_count("degree"))
    return degrees.agg(
        F.max(F.when(F.col("incoming"), F.col("degree"))).alias("max_in_degree"),
        F.max(F.when(~F.col("incoming"), F.col("degree"))).alias("max_out_degree"),
    )


def top_in_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, id, in_degree)`` for the ``k`` most-linked ids, ties to the smaller id."""
    best = top_k(in_degrees(edges), [F.desc("in_degree"), F.asc("id")], k)
    return best.select(F.col("rank").cast("int").alias("rank"), "id", "in_degree")


def top_vertex_titles(vertices: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """``(id, title)`` of every vertex line whose id is among the ``k`` most linked."""
    best = top_in_degree(edges, k).select("id")
    # At most k ids: broadcasting them is bounded by k.
    return vertices.join(F.broadcast(best), "id", "left_semi").select("id", "title")


def edge_sample(edges: DataFrame, n: int = 150) -> DataFrame:
    """The first ``n`` edge lines by (src, dst), repeats then collapsed."""
    return edges.orderBy("src", "dst").limit(n).distinct()


def _undirected_pairs(edges: DataFrame) -> DataFrame:
    """Each edge as ``(u, v)`` with ``u > v``; self-loops dropped, pairs distinct."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("u"),
            F.least("src", "dst").alias("v"),
        )
        .distinct()
    )


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _merge_targets(pairs: DataFrame, turn: int) -> DataFrame:
    """``(id, target)``: each node with the node it merges into, among its neighbours and itself.

    All nodes are put in a random order, new in each round, and merge into the
    first node they can.  The node comes back as an aggregate of itself, so a
    join on it does not inherit the grouping's partitioning: both join sides
    are shuffled afresh and adaptive execution can split the partition of a hub.
    """
    own, other = (F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("place"), F.col(c).alias("node")) for c in ("u", "v"))
    first = F.min(F.least(own, other))["node"]
    return _both_ways(pairs).groupBy("u").agg(F.max("u").alias("id"), first.alias("target")).select("id", "target")


def _merged(pairs: DataFrame, targets: DataFrame) -> DataFrame:
    """``pairs`` between the nodes that their ends merge into; links within a merged node are gone."""
    for end in ("u", "v"):
        pairs = pairs.join(targets.select(F.col("id").alias(end), F.col("target").alias(f"new_{end}")), end)
    return _undirected_pairs(pairs.select(F.col("new_u").alias("src"), F.col("new_v").alias("dst")))


def component_links(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(u, v)``: every non-smallest vertex of a component linked to the component's smallest id.

    Only edges between known vertices count.  Repeated edges are removed
    before the vertex checks, so a hub's parallel links travel once.
    """
    return star_links(known_edges(vertex_ids, _undirected_pairs(edges), "u", "v"))


def known_edges(vertex_ids: DataFrame, edges: DataFrame, *ends: str) -> DataFrame:
    """The rows of ``edges`` whose ``ends`` (``src`` and ``dst`` unless given) are both vertices."""
    for end in ends or ("src", "dst"):
        known = vertex_ids.groupBy("id").agg(F.max("id").alias(end)).select(end)
        edges = edges.join(known, end, "left_semi")
    return edges


def star_links(pairs: DataFrame) -> DataFrame:
    """``(u, v)``: every node that is not its component's smallest, linked to that smallest node.

    ``pairs (u, v)`` are undirected links of numbers or texts, repeats and
    either direction allowed; a link to itself or with a null end is ignored.

    Each round merges every node into a neighbour (Łącki et al., *Connected
    Components at Scale via Local Contractions*, 2018).  Links within a merged
    node vanish, and with its last link a finished component leaves the graph.
    So links shrink by a constant factor a round, however long a path or large
    a hub, and all rounds together cost little more than the first.  Once no
    more than :data:`LINKS_PER_TASK` are left, one task joins the rest.  The
    rounds' merges are then followed back from the last to the first.

    Every round is written under the shared checkpoint folder, so a lost
    executor repeats part of one round.  Links of earlier rounds, written by
    this run, are removed.
    """
    spark = pairs.sparkSession
    work = new_work_dir(spark, "components")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    links = write(_undirected_pairs(pairs.select(F.col("u").alias("src"), F.col("v").alias("dst"))), "links-0")
    rounds = []
    while links.count() > LINKS_PER_TASK:
        i = len(rounds)
        rounds.append(write(_merge_targets(links, i), f"targets-{i}"))
        links = write(_merged(links, rounds[-1]), f"links-{i + 1}")
        remove_own_folder(spark, f"{work}/links-{i}")
    kind = links.schema["u"].dataType.simpleString()
    roots = write(links.coalesce(1).mapInArrow(_join_all, f"id {kind}, root {kind}"), "roots")
    if not rounds:
        return roots.filter("id <> root").select(F.col("id").alias("u"), F.col("root").alias("v"))
    for i, targets in reversed(list(enumerate(rounds))):
        later = roots.select(F.col("id").alias("target"), "root")
        roots = write(targets.join(later, "target", "left").select("id", F.coalesce("root", "target").alias("root")), f"roots-{i}")
    smallest = write(roots.groupBy("root").agg(F.min("id").alias("v")), "smallest")
    return roots.join(smallest, "root").filter("id <> v").select(F.col("id").alias("u"), "v")


def _join_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every end of the links ``(u, v)`` with the smallest node of its component."""
    parent: dict = {}

    def root(node):
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            low, high = sorted((root(u), root(v)))
            parent[high] = low
    if parent:
        nodes = list(parent)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(map(root, nodes), kind)], names=["id", "root"])


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, title, component)`` for every distinct vertex id; component is the
    smallest id of its weakly connected component, an edgeless vertex its own."""
    per_id = vertices.groupBy("id").agg(F.min("title").alias("title"))
    links = component_links(per_id.select("id"), edges)
    return per_id.join(links.select(F.col("u").alias("id"), F.col("v").alias("_c")), "id", "left").select(
        "id", "title", F.coalesce("_c", "id").alias("component")
    )


def component_sizes(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(component, vertices, edges)``: distinct ids per component and the edge
    lines with both ends in it (repeats and self-loops counted)."""
    labels = materialize(connected_components(vertices, edges).select("id", "component"), "labels")
    sizes = labels.groupBy("component").agg(_count("vertices"))
    per_pair = edges.groupBy("src", "dst").agg(_count("n"))
    inside = (
        per_pair.join(labels.select(F.col("id").alias("src"), F.col("component").alias("c1")), "src")
        .join(labels.select(F.col("id").alias("dst"), F.col("component").alias("c2")), "dst")
        .filter(F.col("c1") == F.col("c2"))
        .groupBy(F.col("c1").alias("component"))
        .agg(F.sum("n").alias("edges"))
    )
    return sizes.join(inside, "component", "left").select(
        "component", "vertices", F.coalesce("edges", F.lit(0)).alias("edges")
    )
