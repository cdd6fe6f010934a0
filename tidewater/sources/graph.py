"""Graph sources: tab-separated vertex and edge lines to DataFrames.

Lines are parsed on the executors with built-in string functions; nothing
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.graph import (
    field_count,
    first_field,
    has_tab,
    second_field,
    strip_trailing_cr,
)
from tidewater.sources.tables import read_text


def parse_vertices(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(id, title)`` for every vertex line, repeats kept; title is null without a tab."""
    line = strip_trailing_cr(F.col(line_col))
    return lines.select(first_field(line).alias("id"), second_field(line).alias("title"))


def parse_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(src, dst)`` for every edge line that has a tab, repeats kept."""
    line = strip_trailing_cr(F.col(line_col))
    return lines.filter(has_tab(line)).select(
        first_field(line).alias("src"), second_field(line).alias("dst")
    )


def vertex_line_report(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per problem: lines without a tab or with more than two fields,
    and ids that occur on more than one line."""
    line = strip_trailing_cr(F.col(line_col))
    shape = lines.select(
        F.when(~has_tab(line), F.lit("no_tab"))
        .when(field_count(line) > 2, F.lit("extra_field"))
        .alias("problem"),
        first_field(line).alias("id"),
        F.col(line_col).alias("line"),
    ).filter(F.col("problem").isNotNull())
    repeated = (
        lines.select(first_field(line).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select(F.lit("repeated_id").alias("problem"), "id", F.lit(None).cast("string").alias("line"))
    )
    return shape.unionByName(repeated)


def edge_report(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """One row of counts: edges, edges with an endpoint that is not a vertex,
    self-loops and repeated edges (lines beyond the first of each pair)."""
    # Parallel edges are counted once per pair before the joins, so a hub's
    # repeated links do not all travel to the join.
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    ids = vertices.select("id").distinct()
    src_ok = ids.select(F.col("id").alias("src"), F.lit(True).alias("_src_ok"))
    dst_ok = ids.select(F.col("id").alias("dst"), F.lit(True).alias("_dst_ok"))
    per_pair = (
        pairs.join(src_ok, "src", "left")
        .join(dst_ok, "dst", "left")
        .withColumn("dangling", F.col("_src_ok").isNull() | F.col("_dst_ok").isNull())
    )
    return per_pair.agg(
        F.sum("n").alias("edges"),
        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("n"))), F.lit(0)).alias("dangling_edges"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).alias("self_loops"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_edges"),
    )


def read_graph(spark: SparkSession, vertex_path: str, edge_path: str) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges from headerless tab-separated text files."""
    vertices = parse_vertices(read_text(spark, vertex_path), "value")
    edges = parse_edges(read_text(spark, edge_path), "value")
    return vertices, edges
