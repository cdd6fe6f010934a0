"""Importance of the vertices of a link graph, by where a random surfer spends time.

With ``M`` moving a surfer along an out-edge and damping ``d``, the scores are
proportional to ``1 + dM1 + (dM)^2 1 + ...``: a surfer who starts anywhere and
walks on with probability ``d``.  Surfers stuck on a page without out-edges jump
anywhere, like all others who stop, so scaling the sum to 1 accounts for them.

Pages are dealt over parts of bounded size and numbered there.  The links between
two parts are one row, kept as arrays with the part they leave.  So a step is one
array sum a row, and shuffles one number for each page that a part links to, not
a row per link.  A page with very many links would overload its part; its surfers
go on through several helper nodes that share its links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import new_work_dir, remove_own_folder

# Steps between two written tables; a lost executor repeats at most these.
STEPS_PER_WRITE = 8
# A page with more links than this gets helper nodes for them.
LINKS_PER_NODE = 50_000
# Pages and links of a part, on average; they take about 20 MB in a task.
ROWS_PER_PART = 500_000
# A node's number is its part, then its place there in so many bits.
PLACE_BITS = 32

_BLOCKS = "part long, to long, sources binary, shares binary, places binary, starts binary"
_ARRIVALS = "part long, places binary, visits binary, change double"


def page_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """``(id, title, score)`` for every distinct vertex id; scores sum to 1.

    Parallel edges and self-loops count, edges with an unknown end do not.
    ``title`` is the smallest of an id's titles.  Steps go on until what they
    still add is below ``tolerance`` of every score.
    """
    spark = vertices.sparkSession
    work = new_work_dir(spark, "page_rank")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    titles = write(vertices.filter("id is not null").groupBy("id").agg(F.min("title").alias("title")), "titles")
    parts = 1 + (titles.count() + edges.count()) // ROWS_PER_PART
    pages = write(titles.withColumn("node", _number(F.pmod(F.xxhash64("id"), F.lit(parts)), "id")), "pages")
    links = write(_links(pages, edges), "links")
    helpers = write(_helpers(links, parts), "helpers")
    moves = _moves(pages, links, helpers, damping).withColumn("part", F.shiftright("src", PLACE_BITS))
    blocks = write(moves.groupBy("part").applyInArrow(_blocks, _BLOCKS), "blocks")
    remove_own_folder(spark, f"{work}/links")
    # Lost partitions are read again from the written table.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(partitions, "part").sortWithinPartitions("part").persist()
    # Every step adds about ``shrinks`` times what the one before added; a move through a helper takes two steps.
    shrinks = damping ** (0.5 if helpers.take(1) else 1)
    arrivals = spark.createDataFrame([], _ARRIVALS)
    i = 0
    while True:
        for _ in range(STEPS_PER_WRITE):
            arrivals = blocks.groupBy("part").cogroup(arrivals.groupBy("part")).applyInArrow(_step, _ARRIVALS)
        arrivals = write(arrivals, f"arrivals-{i}")
        if i:
            remove_own_folder(spark, f"{work}/arrivals-{i - 1}")
        i += 1
        largest = arrivals.agg(F.max("change")).first()[0]
        if largest is None or largest * shrinks / (1 - shrinks) <= tolerance:
            break
    last = blocks.groupBy("part").cogroup(arrivals.groupBy("part")).applyInArrow(_visits, "node long, visits double")
    visits = write(pages.join(last, "node").select("id", "title", "visits"), "visits")
    blocks.unpersist()
    total = visits.agg(F.sum("visits")).first()[0]
    return visits.select("id", "title", (F.col("visits") / F.lit(total)).alias("score"))


def _number(part: Column, *order: str) -> Column:
    """The number of a node in ``part``, placed there by ``order``."""
    place = F.row_number().over(Window.partitionBy(part).orderBy(*order)) - 1
    return F.shiftleft(part.cast("long"), PLACE_BITS) + place


def _links(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """``(src, dst, n)``: the numbers of two pages and how many edges lead from one to the other."""
    links = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    for end in ("src", "dst"):
        links = links.join(pages.select(F.col("id").alias(end), F.col("node").alias(f"{end}_node")), end)
    return links.select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"), "n")


def _helper(links: str) -> Column:
    """Which helper of a page with so many ``links`` a link belongs to; null if the page has none."""
    return F.when(F.col(links) > LINKS_PER_NODE, F.pmod(F.xxhash64("dst"), F.ceil(F.col(links) / LINKS_PER_NODE)))


def _helpers(links: DataFrame, parts: int) -> DataFrame:
    """``(page, links, helper, through, via)``: the helper nodes ``via`` of pages with very many links.

    ``through`` of a page's edges belong to the helper.  Helpers have parts of their own.
    """
    many = links.groupBy("src").agg(F.count(F.lit(1)).alias("links"), F.max("src").alias("page")).filter(F.col("links") > LINKS_PER_NODE)
    found = links.join(many.select(F.col("page").alias("src"), "links"), "src").withColumn("helper", _helper("links"))
    found = found.groupBy(F.col("src").alias("page"), "links", "helper").agg(F.sum("n").alias("through"))
    part = parts + F.pmod(F.xxhash64("page", "helper"), F.lit(parts))
    return found.withColumn("via", _number(part, "page", "helper"))


def _moves(pages: DataFrame, links: DataFrame, helpers: DataFrame, damping: float) -> DataFrame:
    """``(src, dst, share)``: the share of a node's surfers that follows each link.

    A row with ``dst`` -1 for every node has the surfers who start there.
    """
    out = links.groupBy("src").agg(F.sum("n").alias("out"), F.count(F.lit(1)).alias("links"), F.max("src").alias("page"))
    counted = links.join(out.select(F.col("page").alias("src"), "out", "links"), "src").withColumn("helper", _helper("links"))
    # There is at most one helper for LINKS_PER_NODE / 2 links.
    known = F.broadcast(helpers.select(F.col("page").alias("src"), "helper", "through", "via"))
    onward = counted.join(known, ["src", "helper"], "left").select(
        F.coalesce("via", "src").alias("src"), "dst", (damping * F.col("n") / F.coalesce("through", "out")).alias("share")
    )
    totals = helpers.groupBy("page").agg(F.sum("through").alias("out"))
    to_helpers = helpers.join(totals, "page").select(F.col("page").alias("src"), F.col("via").alias("dst"), (F.col("through") / F.col("out")).alias("share"))
    starts = pages.select("node", F.lit(1.0).alias("share")).unionByName(helpers.select(F.col("via").alias("node"), F.lit(0.0).alias("share")))
    return onward.unionByName(to_helpers).unionByName(starts.select(F.col("node").alias("src"), F.lit(-1).cast("long").alias("dst"), "share"))


def _blocks(moves: pa.Table) -> pa.Table:
    """The links of a part as one row for each part they lead to.

    Links are ordered by the page they lead to: ``sources`` and ``shares`` have
    a value per link, ``places`` one per page, whose links begin at ``starts``.
    The row without ``to`` has the surfers who start at each node as ``shares``.
    """
    src, dst, share = (moves[c].to_numpy() for c in ("src", "dst", "share"))
    part, place, own = int(src[0]) >> PLACE_BITS, _place(src), dst < 0
    start = np.zeros(own.sum())
    start[place[own]] = share[own]
    rows = [(part, None, None, start.tobytes(), None, None)]
    order = np.argsort(dst, kind="stable")[len(start) :]
    place, share = place[order], share[order]
    pages, first = np.unique(dst[order], return_index=True)
    to = pages >> PLACE_BITS
    cuts = [0, *(np.flatnonzero(np.diff(to)) + 1), len(pages)] if len(pages) else []
    first = np.append(first, len(order))
    for a, b in zip(cuts, cuts[1:]):
        links = slice(first[a], first[b])
        starts = (first[a:b] - first[a]).astype(np.int32)
        rows.append((part, int(to[a]), place[links].tobytes(), share[links].tobytes(), _place(pages[a:b]).tobytes(), starts.tobytes()))
    kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 4)
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["part", "to", "sources", "shares", "places", "starts"])


def _place(nodes: np.ndarray) -> np.ndarray:
    return (nodes & ((1 << PLACE_BITS) - 1)).astype(np.int32)


def _array(value: pa.BinaryScalar, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _arrived(blocks: pa.Table, arrivals: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
    """Visits of a part's nodes after the latest step, and after the one before if there was one."""
    visits = next(_array(shares) for to, shares in zip(blocks["to"], blocks["shares"]) if not to.is_valid).copy()
    before = None
    for places, arriving in zip(arrivals["places"], arrivals["visits"]):
        if places.is_valid:
            visits[_array(places, np.int32)] += _array(arriving)
        else:
            before = _array(arriving)
    return visits, before


def _step(blocks: pa.Table, arrivals: pa.Table) -> pa.Table:
    """What a part sends to each part it links to, and its own visits to itself, with their largest relative change."""
    visits, before = _arrived(blocks, arrivals)
    part = blocks["part"][0].as_py()
    change = np.inf if before is None else float(np.max(np.abs(visits - before) / np.maximum(visits, np.finfo(float).tiny)))
    rows = [(part, None, visits.tobytes(), change)]
    for to, sources, shares, places, starts in zip(*(blocks[c] for c in ("to", "sources", "shares", "places", "starts"))):
        if to.is_valid:
            moving = visits[_array(sources, np.int32)] * _array(shares)
            rows.append((to.as_py(), places.as_py(), np.add.reduceat(moving, _array(starts, np.int32)).tobytes(), None))
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.float64())
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["part", "places", "visits", "change"])


def _visits(blocks: pa.Table, arrivals: pa.Table) -> pa.Table:
    """The visits of each node of a part."""
    visits, _ = _arrived(blocks, arrivals)
    first = blocks["part"][0].as_py() << PLACE_BITS
    return pa.table({"node": np.arange(first, first + len(visits)), "visits": visits})
