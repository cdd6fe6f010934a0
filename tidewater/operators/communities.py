"""Communities of a link graph: pages that link among themselves more than to others.

Every page starts as a community of its own and moves, round by round, to the
community that most of its links lead to or come from.  A link counts less the more
links its two ends have, so pages that everyone links to do not draw all others
into one community.  A dense group can end up in several pieces.  So communities then
join, as long as two have more links between them than chance would give.  Many
join at once in each round; when few links between communities are left, one task
joins the rest, best pairs first.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.config import new_work_dir, remove_own_folder
from tidewater.operators.graph import LINKS_PER_TASK, known_edges

# Rounds end when fewer pages than this share move, or after so many.
SETTLED_SHARE = 0.01
MOST_ROUNDS = 10


def communities(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, title, community, pages)`` for every distinct vertex id.

    ``community`` is the smallest id of a page's community and ``pages`` its
    size; a page without links is alone.  Links count in both directions and as
    often as they occur; those with an unknown end and loops do not.  ``title``
    is the smallest of an id's titles.  The result depends only on the graph.
    """
    spark = vertices.sparkSession
    work = new_work_dir(spark, "communities")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    pages = write(vertices.groupBy("id").agg(F.min("title").alias("title")), "pages")
    links = write(_weighted_links(pages.select("id"), edges), "links")
    labels = write(pages.select("id", F.col("id").alias("label")), "labels-0")
    for i in range(1, MOST_ROUNDS + 1):
        labels = write(_moved(labels, links, i), f"labels-{i}")
        remove_own_folder(spark, f"{work}/labels-{i - 1}")
        # Only half of the pages may move in a round.
        if labels.filter("moved").count() <= SETTLED_SHARE / 2 * pages.count():
            break
    labels = labels.select("id", "label")
    between = write(_relabelled(links, labels.withColumnRenamed("id", "old")), "between-0")
    for i in count(1):
        last = between.count() <= LINKS_PER_TASK
        if last:
            pairs = write(between.coalesce(1).mapInArrow(_join_best_first, "old string, new string"), f"pairs-{i}")
        else:
            wishes = write(_wishes(between), f"wishes-{i}")
            if wishes.isEmpty():
                break
            pairs = write(_granted(wishes, i), f"pairs-{i}")
        labels = write(_renamed(labels, "label", pairs), f"joined-{i}")
        if last:
            break
        renamed = _renamed(_renamed(between, "id", pairs), "other", pairs)
        between = write(renamed.groupBy("id", "other").agg(F.sum("n").alias("n")), f"between-{i}")
        remove_own_folder(spark, f"{work}/between-{i - 1}")
    named = labels.groupBy("label").agg(F.min("id").alias("community"), F.count(F.lit(1)).alias("pages"), F.max("label").alias("_label"))
    named = write(named.select(F.col("_label").alias("label"), "community", "pages"), "communities")
    return pages.join(labels.select("id", "label"), "id").join(named, "label").select("id", "title", "community", "pages")


def _weighted_links(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, other, weight)``, both ways."""
    known = known_edges(ids, edges.filter("src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    ends = F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other")), F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))
    both = known.select(F.inline(ends), "n").groupBy("id", "other").agg(F.sum("n").alias("n"))
    degrees = both.groupBy("id").agg(F.sum("n").alias("degree"), F.max("id").alias("_id"))
    for end in ("id", "other"):
        both = both.join(degrees.select(F.col("_id").alias(end), F.col("degree").alias(f"{end}_degree")), end)
    return both.select("id", "other", "n", (F.col("n") / F.sqrt(F.col("id_degree") * F.col("other_degree"))).alias("weight"))


def _relabelled(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, other, n)``: links between communities, those within one included."""
    for end in ("id", "other"):
        links = links.join(labels.select(F.col("old").alias(end), F.col("label").alias(f"{end}_label")), end)
    return links.groupBy(F.col("id_label").alias("id"), F.col("other_label").alias("other")).agg(F.sum("n").alias("n"))


def _wishes(between: DataFrame) -> DataFrame:
    """``(id, links, other, room)``: each community that has links beyond chance, with the other it has most of them with.

    ``room`` is how many links may join the other first before it no longer pays.
    """
    total = between.agg(F.sum("n")).first()[0] or 1
    sizes = between.groupBy("id").agg(F.sum("n").alias("links"), F.max("id").alias("_id"))
    apart = between.filter("id <> other")
    for end in ("id", "other"):
        apart = apart.join(sizes.select(F.col("_id").alias(end), F.col("links").alias(f"{end}_links")), end)
    gain = F.col("n") - F.col("id_links") * F.col("other_links") / total
    room = F.col("n") * total / F.col("id_links") - F.col("other_links")
    choice = F.struct((-gain).alias("gain"), "other", room.alias("room"), F.col("id_links").alias("links"))
    return apart.filter(gain > 0).groupBy("id").agg(F.min(choice).alias("best")).select("id", "best.links", "best.other", "best.room")


def _granted(wishes: DataFrame, turn: int) -> DataFrame:
    """``(old, new)``: the communities that join another in this round.

    A random half joins and the other half is joined, so many can join one at
    once.  They come in random order, and each only while it still pays.
    """

    def joins(name: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(turn), name), F.lit(2)) == 0

    coming = wishes.filter(joins("id") & ~joins("other"))
    crowds = coming.groupBy("other").agg(F.sum("links").alias("crowd"), F.max("other").alias("_other"))
    place = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
    before = place * (F.col("crowd") - F.col("links"))
    joined = coming.join(crowds.select(F.col("_other").alias("other"), "crowd"), "other").filter(before < F.col("room"))
    return joined.select(F.col("id").alias("old"), F.col("other").alias("new"))


def _join_best_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(old, new)`` after joining the two communities with most links beyond chance, until none have any."""
    near: dict[str, dict[str, int]] = defaultdict(dict)
    links: Counter[str] = Counter()
    for batch in batches:
        for a, b, n in zip(*(column.to_pylist() for column in batch.columns)):
            links[a] += n
            if a != b:
                near[a][b] = n
    total = links.total()

    def entry(a: str, b: str) -> tuple[float, str, str]:
        return links[a] * links[b] / total - near[a][b], min(a, b), max(a, b)

    heap = [e for a in near for b in near[a] if a < b and (e := entry(a, b))[0] < 0]
    heapify(heap)
    into: dict[str, str] = {}
    while heap:
        found = heappop(heap)
        _, a, b = found
        if a in into or b in into:
            continue
        # A pair loses when one of the two grows by others; it then waits for its new turn.
        now = entry(a, b)
        if now > found:
            if now[0] < 0:
                heappush(heap, now)
            continue
        if len(near[a]) < len(near[b]):
            a, b = b, a
        into[b] = a
        links[a] += links[b]
        for c, n in near.pop(b).items():
            del near[c][b]
            if c != a:
                near[a][c] = near[c][a] = near[a].get(c, 0) + n
                if (e := entry(a, c))[0] < 0:
                    heappush(heap, e)
    # Whatever a community joined may have joined another later, so the latest are followed first.
    for old in reversed(into):
        into[old] = into.get(into[old], into[old])
    if into:
        yield pa.RecordBatch.from_arrays([pa.array(into.keys(), pa.string()), pa.array(into.values(), pa.string())], names=["old", "new"])


def _renamed(rows: DataFrame, column: str, pairs: DataFrame) -> DataFrame:
    joined = rows.join(pairs.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new").select(rows.columns)


def _moved(labels: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    """``(id, label, moved)`` after half of the pages, another half each round, went where most of their links go."""
    pulls = links.join(labels.select(F.col("id").alias("other"), "label"), "other").groupBy("id", "label").agg(F.sum("weight").alias("pull"))
    # Ties go to the smaller label; rounding keeps the order of sums out of the choice.
    strongest = pulls.groupBy("id").agg(F.min(F.struct((-F.round("pull", 9)).alias("pull"), "label")).alias("best"), F.max("id").alias("_id"))
    turns = F.pmod(F.xxhash64(F.col("id"), F.lit(turn // 2)) + turn, F.lit(2)) == 0
    label = F.when(turns, F.coalesce("best.label", "label")).otherwise(F.col("label"))
    joined = labels.select("id", "label").join(strongest.select(F.col("_id").alias("id"), "best"), "id", "left")
    return joined.select("id", label.alias("label"), (label != F.col("label")).alias("moved"))
