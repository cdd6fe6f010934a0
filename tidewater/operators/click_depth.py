"""How many clicks lead from given start pages to every page of a link graph.

Pages are reached in rounds, one click each.  A link is settled once the page it
leads to is reached, so links leave the table as the search spreads, and a few
rounds settle most of a web-like graph.  What may remain are long paths with a
page or two a round; once few links are left, one task follows them to their ends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import new_work_dir, remove_own_folder
from tidewater.operators import graph


def click_depth(vertices: DataFrame, edges: DataFrame, starts: DataFrame) -> DataFrame:
    """``(id, title, clicks)`` for every distinct vertex id.

    ``clicks`` is the smallest number of edges, followed from ``src`` to
    ``dst``, that lead there from any ``id`` of ``starts`` that is a vertex;
    null if none do.  Edges with an unknown end do not count.  ``title`` is the
    smallest of an id's titles.
    """
    spark = vertices.sparkSession
    work = new_work_dir(spark, "click_depth")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    pages = write(vertices.groupBy("id").agg(F.min("title").alias("title")), "pages")
    front = write(starts.select("id").distinct().join(pages.select("id"), "id", "left_semi").withColumn("clicks", F.lit(0)), "reached-0")
    links = graph.known_edges(pages.select("id"), edges.filter("src <> dst").select("src", "dst").distinct())
    reached, i = [front], 0
    while True:
        # Links to the pages reached last are settled.
        links = write(links.join(front.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst"), f"links-{i}")
        if i:
            remove_own_folder(spark, f"{work}/links-{i - 1}")
        if links.count() <= graph.LINKS_PER_TASK:
            break
        i += 1
        next_pages = links.join(front.select(F.col("id").alias("src")), "src", "left_semi").groupBy("dst").agg(F.lit(i).alias("clicks"))
        front = write(next_pages.withColumnRenamed("dst", "id"), f"reached-{i}")
        if front.isEmpty():
            break
        reached.append(front)
    if links.count() <= graph.LINKS_PER_TASK:
        # Reached pages matter here only where a link goes on from them.
        going_on = front.join(links.select(F.col("src").alias("id")).distinct(), "id", "left_semi").select(F.lit(None).cast("string").alias("src"), F.col("id").alias("dst"))
        rest = links.unionByName(going_on).coalesce(1)
        reached.append(write(rest.mapInArrow(_follow(i), "id string, clicks int"), "followed"))
    depths = reached[0]
    for more in reached[1:]:
        depths = depths.unionByName(more)
    return pages.join(depths, "id", "left").select("id", "title", "clicks")


def _follow(depth: int):
    """Follows links ``(src, dst)`` breadth first; a null ``src`` marks a page at ``depth``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets, front = defaultdict(list), []
        for batch in batches:
            for src, dst in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                front.append(dst) if src is None else targets[src].append(dst)
        seen, found, clicks = set(front), {}, depth
        while front:
            clicks += 1
            front = [page for at in front for page in targets[at] if page not in seen and not seen.add(page)]
            found |= dict.fromkeys(front, clicks)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int32())], names=["id", "clicks"])

    return run
