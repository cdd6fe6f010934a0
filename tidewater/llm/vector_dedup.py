"""Near-duplicate vectors by NN-descent.

1. Equal vectors become one node.
2. Neighbour lists start from random projections: vectors are sorted by the
   side of several random planes they lie on, and compared with those around.
3. Each round joins the lists with themselves: neighbours of one node are
   compared with each other, and better neighbours replace worse ones.
4. Every compared pair of near duplicates links its components, also if neither
   list has room for it.  A node lists neighbours inside and outside its
   component apart, so a tight group never hides the groups next to it.
5. A sample of nodes is compared with all vectors.  Links that the lists missed
   are counted against the recall; while that is too low, rounds go on.  The
   sample grows until it holds enough links.  If it never does, rounds go on
   until a lone pair at the threshold has very likely shared a side of all
   planes of a sorting.
6. All members of a component are compared in blocks to count their links.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.operators.graph import star_links

log = logging.getLogger(__name__)

LIST_SIZE = 10
# Sortings per round, and vectors compared with each other in a sorting.
SORTINGS = 6
RUN = 64
# Members of a component compared at once.
BLOCK_MEMBERS = 1024
# Nodes audited at first and at most, and links that suffice to estimate the recall.
AUDITED, MOST_AUDITED = 256, 16_384
ENOUGH_LINKS = 200
MOST_ROUNDS = 12

# Besides neighbours, compared pairs hold links to a near duplicate; those have no cosine.
EDGES = "node long, near long, cosine double, inside boolean"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, unit)``: vectors of length one in double precision, null for those that cannot link."""
    x = F.transform(vector_col, lambda v: v.cast("double"))
    fine = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    norm = F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(fine, x).alias("x"), F.when(fine, norm).alias("norm"))
    return rows.select("id", F.when(F.col("norm") > 0, F.transform("x", lambda v: v / F.col("norm"))).alias("unit"))


def _best(edges: DataFrame) -> DataFrame:
    """The :data:`LIST_SIZE` nearest different neighbours of every node, inside and outside its component."""
    listed = edges.filter("cosine is not null")
    distinct = listed.groupBy("node", "inside", "near").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy("node", "inside").orderBy(F.desc("cosine"), "near")
    best = distinct.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= LIST_SIZE)
    return best.select("node", "near", "cosine", "inside")


def _first_reached(near: np.ndarray) -> np.ndarray:
    """For each of a few vectors, the first one that it reaches over near duplicates."""
    first = np.arange(len(near))
    if np.count_nonzero(near) > len(near):
        while True:
            earlier = np.where(near, first, len(near)).min(1)
            if (earlier == first).all():
                break
            first = earlier
    return first


def _compare_all(ids: np.ndarray, roots: np.ndarray, x: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """The nearest others of every vector in a small set, and links that join all its near duplicates."""
    cosines = x @ x.T
    np.fill_diagonal(cosines, 2)
    first = _first_reached(cosines >= threshold)
    linked = np.flatnonzero(first != np.arange(len(ids)))
    found = [(ids[linked], ids[first[linked]], np.full(len(linked), np.nan), np.zeros(len(linked), bool))]
    np.fill_diagonal(cosines, -2)
    own = roots[:, None] == roots
    k = min(LIST_SIZE, len(ids) - 1)
    for inside in (False, True):
        some = np.where(own == inside, cosines, -2)
        near = np.argpartition(-some, k - 1, axis=1)[:, :k] if k else np.empty((len(ids), 0), int)
        rows, near = np.repeat(np.arange(len(ids)), k), near.ravel()
        kept = some[rows, near] > -1.5
        rows, near = rows[kept], near[kept]
        found.append((ids[rows], ids[near], cosines[rows, near], np.full(len(rows), inside)))
    return tuple(map(np.concatenate, zip(*found)))


def _edge_batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, t) for t in (int, int, float, bool)]
    arrays = [pa.array(c, from_pandas=True) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, names=["node", "near", "cosine", "inside"])


def _planes(count: int) -> int:
    """Planes per sorting: as many as leave about half a run of ``count`` vectors on the same sides."""
    return max(1, math.ceil(math.log2(max(1, count) / (RUN // 2))))


def _rounds_needed(planes: int, threshold: float, least_recall: float) -> int:
    """Rounds after which a pair at ``threshold`` has lain on the same sides once, with probability ``least_recall``."""
    together = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** planes
    if together >= 1 or least_recall <= 0:
        return 1
    missed = max(1 - least_recall, 1e-6)
    return math.ceil(math.log(missed) / math.log1p(-together) / SORTINGS) if together > 0 else MOST_ROUNDS


def _projected(nodes: DataFrame, seed: int, planes: int, threshold: float) -> DataFrame:
    """Edges from :data:`SORTINGS` sortings by random planes."""

    def place(batches):
        for batch in batches:
            x = _matrix(batch["unit"])
            for sorting in range(SORTINGS):
                normals = np.random.default_rng([seed, sorting]).standard_normal((x.shape[1], planes + 1))
                sides = x @ normals
                code = (sides[:, :planes] > 0) @ (1 << np.arange(planes)) + (sorting << planes)
                columns = [pa.array(code), pa.array(sides[:, planes]), batch["node"], batch["root"], batch["unit"]]
                yield pa.RecordBatch.from_arrays(columns, names=["code", "side", "node", "root", "unit"])

    def compare(batches):
        for batch in batches:
            ids, roots, x = batch["node"].to_numpy(), batch["root"].to_numpy(), _matrix(batch["unit"])
            # Runs overlap by half, so vectors next to each other always meet.
            starts = range(0, max(1, len(ids) - RUN // 2), RUN // 2)
            runs = [slice(i, i + RUN) for i in starts]
            yield _edge_batch([_compare_all(ids[r], roots[r], x[r], threshold) for r in runs])

    placed = nodes.mapInArrow(place, "code long, side double, node long, root long, unit array<double>")
    ordered = placed.repartitionByRange("code", "side").sortWithinPartitions("code", "side")
    return ordered.mapInArrow(compare, EDGES)


def _descend(nodes: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """Edges between neighbours of the same node."""
    # A node's neighbours in both directions; _best bounds those of a popular node.
    back = lists.select(F.col("near").alias("node"), F.col("node").alias("near"), "cosine", "inside")
    both = _best(lists.unionByName(back))
    around = (
        both.join(nodes.select(F.col("node").alias("near"), "root", "unit"), "near")
        .groupBy("node")
        .agg(F.collect_list(F.struct("near", "root", "unit")).alias("around"))
    )

    def compare(batches):
        for batch in batches:
            found = []
            for group in batch["around"]:
                members = group.values
                ids, roots = (members.field(name).to_numpy() for name in ("near", "root"))
                found.append(_compare_all(ids, roots, _matrix(members.field("unit")), threshold))
            yield _edge_batch(found)

    return around.select("around").mapInArrow(compare, EDGES)


def _relabelled(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """``lists`` with ``inside`` by the components of ``roots``."""
    of = roots.select("node", "root")
    ends = lists.drop("inside").join(of, "node").join(of.select(F.col("node").alias("near"), F.col("root").alias("other")), "near")
    return ends.select("node", "near", "cosine", (F.col("root") == F.col("other")).alias("inside"))


def _audit(nodes: DataFrame, count: int, threshold: float) -> DataFrame:
    """All links ``(node, near)`` of a sample of the ``count`` nodes, by comparing them with every vector.

    The sample grows until it holds :data:`ENOUGH_LINKS`, all nodes or :data:`MOST_AUDITED`.
    """
    size = AUDITED
    while True:
        truth = materialize(_links_of_sample(nodes, size, threshold), "audit")
        if size >= min(count, MOST_AUDITED) or truth.count() >= ENOUGH_LINKS:
            return truth
        size = min(8 * size, MOST_AUDITED)


def _links_of_sample(nodes: DataFrame, size: int, threshold: float) -> DataFrame:
    sample = nodes.select("node", "unit").orderBy(F.xxhash64("node"), "node").limit(size).toArrow()
    ids, x = sample["node"].to_numpy(), _matrix(sample["unit"]) if sample.num_rows else None

    def compare(batches):
        for batch in batches:
            others, y = batch["node"].to_numpy(), _matrix(batch["unit"]).T
            for i in range(0, len(ids), AUDITED):
                some = ids[i : i + AUDITED]
                a, b = np.nonzero((x[i : i + AUDITED] @ y >= threshold) & (some[:, None] != others))
                yield pa.RecordBatch.from_arrays([pa.array(some[a]), pa.array(others[b])], names=["node", "near"])

    return nodes.mapInArrow(compare, "node long, near long")


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``(node, links)``: rows near each node, comparing all members ``(root, node, unit, n)`` of a component."""
    sizes = members.groupBy("root").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int").alias("blocks"), F.max("root").alias("_root")
    )
    dealt = members.join(sizes.select(F.col("_root").alias("root"), "blocks"), "root").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def side(own: str, against: str) -> DataFrame:
        kept = [F.col(c).alias(c) for c in ("root", "node", "unit", "n")]
        return dealt.select(*kept, F.col("own").alias(own), other.alias(against))

    rows, columns = side("i", "j"), side("j", "i")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        links = np.zeros(left.num_rows, np.int64)
        if left.num_rows and right.num_rows:
            near = _matrix(left["unit"]) @ _matrix(right["unit"]).T >= threshold
            near &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
            links = near @ right["n"].to_numpy()
        return pa.table({"node": left["node"], "links": pa.array(links, pa.int64())})

    key = ("root", "i", "j")
    counted = rows.groupBy(*key).cogroup(columns.groupBy(*key)).applyInArrow(compare, "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_recall: float = 0.98,
) -> DataFrame:
    """``(id_col, n_links, component_id)`` for every row of ``vectors``.

    Two rows are linked if their cosine is at least ``threshold``;
    ``component_id`` is the smallest id reachable over links.  Vectors that are
    null, zero, or hold null or non-finite components link with nothing.  Ids
    are integers; rows with the same id and vector count as copies.  Raises if
    the audited recall stays below ``least_recall``.
    """
    rows = materialize(_unit(vectors, id_col, vector_col), "units")
    usable = rows.filter("unit is not null and id is not null")
    nodes = materialize(usable.groupBy("unit").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("n")), "nodes")
    count = nodes.count()
    planes = _planes(count)
    truth = _audit(nodes, count, threshold)
    audited = truth.count()
    # A sample of all nodes measures the recall however few links there are.
    measured = audited >= ENOUGH_LINKS or count <= MOST_AUDITED
    least_rounds = 1 if measured else _rounds_needed(planes, threshold, least_recall)
    roots = nodes.withColumn("root", F.col("node"))
    lists = stars = None
    for round_ in range(max(MOST_ROUNDS, least_rounds)):
        fresh = materialize(_projected(roots, round_, planes, threshold), "compared")
        lists = materialize(_best(fresh if lists is None else fresh.unionByName(_relabelled(lists, roots))), "lists")
        closer = materialize(_descend(roots, lists, threshold), "compared")
        lists = materialize(_best(lists.unionByName(closer)), "lists")
        found = fresh.unionByName(closer).filter("cosine is null").select(F.col("node").alias("u"), F.col("near").alias("v"))
        stars = star_links(found if stars is None else found.unionByName(stars))
        roots = nodes.join(stars.select(F.col("u").alias("node"), F.col("v").alias("root")), "node", "left").select(
            "node", F.coalesce("root", "node").alias("root"), "unit", "n"
        )
        roots = materialize(roots, "components")
        # Whole components are compared in the end, so a link is missed only between components.
        of = roots.select("node", "root")
        ends = truth.join(of, "node").join(of.select(F.col("node").alias("near"), F.col("root").alias("other")), "near")
        missed = ends.filter("root <> other").count()
        recall = 1 - missed / audited if audited else 1.0
        log.info("round %d: recall %.4f over %d links", round_, recall, audited)
        if recall >= least_recall and round_ + 1 >= least_rounds:
            break
    else:
        raise RuntimeError(f"recall stayed at {recall:.3f} after {round_ + 1} rounds")
    linked = roots.join(stars.select(F.explode(F.array("u", "v")).alias("node")).distinct(), "node", "left_semi")
    counted = roots.drop("unit").join(_count_links(linked, threshold), "node", "left")
    per_node = materialize(
        nodes.select("unit", "node").join(
            counted.select("node", F.col("root"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links")), "node"
        ),
        "links",
    )
    joined = rows.join(per_node.select("unit", "root", "links"), "unit", "left")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("component_id")
    )
