"""Graph queries over the ``graph_nodes`` and ``graph_links`` tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Beside
each query is DuckDB SQL that states the same result independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import graph as ops
from tidewater.operators.click_depth import click_depth as clicks_from
from tidewater.operators.communities import communities
from tidewater.operators.page_rank import page_rank as rank_pages
from tidewater.sources.graph import parse_edges, parse_vertices
from tidewater.sources.tables import read_table


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_vertices(read_table(spark, data_dir, "graph_nodes"))


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_edges(read_table(spark, data_dir, "graph_links"))


_VERTICES_SQL = r"""
WITH vl AS (SELECT regexp_replace(line, '\r$', '') AS s FROM graph_nodes)
, v AS (SELECT split_part(s, chr(9), 1) AS id,
               CASE WHEN strpos(s, chr(9)) > 0 THEN split_part(s, chr(9), 2) END AS title FROM vl)
"""
_EDGES_SQL = r"""
, el AS (SELECT regexp_replace(line, '\r$', '') AS s FROM graph_links)
, e AS (SELECT split_part(s, chr(9), 1) AS src, split_part(s, chr(9), 2) AS dst
        FROM el WHERE strpos(s, chr(9)) > 0)
"""
GRAPH_CTE = _VERTICES_SQL + _EDGES_SQL


def read_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return vertices(spark, data_dir)


READ_GRAPH_VERTICES_SQL = GRAPH_CTE + "SELECT id, title FROM v"


def read_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges(spark, data_dir)


READ_GRAPH_EDGES_SQL = GRAPH_CTE + "SELECT src, dst FROM e"


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.in_degrees(edges(spark, data_dir))


IN_DEGREES_SQL = GRAPH_CTE + "SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst"


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.out_degrees(edges(spark, data_dir))


OUT_DEGREES_SQL = GRAPH_CTE + "SELECT src AS id, count(*) AS out_degree FROM e GROUP BY src"


def max_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.max_degrees(edges(spark, data_dir))


MAX_DEGREES_SQL = GRAPH_CTE + """
SELECT (SELECT max(c) FROM (SELECT count(*) AS c FROM e GROUP BY dst)) AS max_in_degree,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM e GROUP BY src)) AS max_out_degree
"""


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_in_degree(edges(spark, data_dir), k=10)


TOP_IN_DEGREE_SQL = GRAPH_CTE + """
, d AS (SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst)
, t AS (SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS rank, id, in_degree FROM d)
SELECT * FROM t WHERE rank <= 10
"""


def top_vertex_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_vertex_titles(vertices(spark, data_dir), edges(spark, data_dir), k=10)


TOP_VERTEX_TITLES_SQL = GRAPH_CTE + """
, d AS (SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst)
, t AS (SELECT id FROM d ORDER BY in_degree DESC, id LIMIT 10)
SELECT id, title FROM v WHERE id IN (SELECT id FROM t)
"""


def edge_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.edge_sample(edges(spark, data_dir), n=150)


EDGE_SAMPLE_SQL = GRAPH_CTE + """
SELECT DISTINCT src, dst FROM (SELECT src, dst FROM e ORDER BY src, dst LIMIT 150)
"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.connected_components(vertices(spark, data_dir), edges(spark, data_dir))


# Components in DuckDB by recursive reachability over undirected edges
# between known vertices, each labelled by its smallest reachable id.
_COMPONENTS_SQL = GRAPH_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """
, ids AS (SELECT id, min(title) AS title FROM v GROUP BY id)
, ue AS (SELECT src AS a, dst AS b FROM e WHERE src IN (SELECT id FROM ids) AND dst IN (SELECT id FROM ids)
         UNION SELECT dst, src FROM e WHERE src IN (SELECT id FROM ids) AND dst IN (SELECT id FROM ids))
, reach(id, r) AS (
    SELECT id, id FROM ids
    UNION
    SELECT reach.id, ue.b FROM reach JOIN ue ON ue.a = reach.r)
, comp AS (SELECT ids.id, ids.title, min(reach.r) AS component FROM ids JOIN reach USING (id) GROUP BY ALL)
"""

CONNECTED_COMPONENTS_SQL = _COMPONENTS_SQL + "SELECT id, title, component FROM comp"


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.component_sizes(vertices(spark, data_dir), edges(spark, data_dir))


COMPONENT_SIZES_SQL = _COMPONENTS_SQL + """
, sizes AS (SELECT component, count(*) AS vertices FROM comp GROUP BY component)
, inside AS (SELECT c1.component, count(*) AS edges FROM e
             JOIN comp c1 ON e.src = c1.id JOIN comp c2 ON e.dst = c2.id
             WHERE c1.component = c2.component GROUP BY c1.component)
SELECT component, vertices, coalesce(edges, 0) AS edges FROM sizes LEFT JOIN inside USING (component)
"""


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its importance by incoming links."""
    return rank_pages(vertices(spark, data_dir), edges(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest clicks to every page from the ten most-linked pages."""
    links = edges(spark, data_dir)
    return clicks_from(vertices(spark, data_dir), links, ops.top_in_degree(links))


CLICK_DEPTH_SQL = GRAPH_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """
, ids AS (SELECT id, min(title) AS title FROM v GROUP BY id)
, ue AS (SELECT DISTINCT src, dst FROM e WHERE src IN (SELECT id FROM ids) AND dst IN (SELECT id FROM ids))
, top AS (SELECT dst AS id FROM e GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 10)
, walk(id, clicks) USING KEY (id) AS (
    SELECT id, 0 FROM top WHERE id IN (SELECT id FROM ids)
    UNION
    SELECT ue.dst, min(walk.clicks) + 1 FROM walk JOIN ue ON ue.src = walk.id
    WHERE ue.dst NOT IN (SELECT id FROM recurring.walk) GROUP BY ue.dst)
SELECT ids.id, ids.title, walk.clicks FROM ids LEFT JOIN walk USING (id)
"""


def page_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the community of pages that it belongs to by its links."""
    return communities(vertices(spark, data_dir), edges(spark, data_dir))
