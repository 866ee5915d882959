"""Co-appearance graph reports: degrees, the most and least connected nodes
with their names, clean edge lists and whole-graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.formatting import format_line
from corvid.operators import graph as g
from corvid.operators.joins import rows_at_minimum
from corvid.sources.staging import stage


def clean_names(names: DataFrame) -> DataFrame:
    """One name per node id: the least non-null name (code-point order)."""
    return names.groupBy("id").agg(F.min("name").alias("name"))


GRAPH_NAMES_CLEAN_SQL = "SELECT id, min(name) AS name FROM graph_names GROUP BY id"


def most_connected_node(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """The node of greatest degree (least id on ties) with its least name.

    The top node is found once by a per-task top-1 and fetched as one row;
    its id then filters the names scan (pushed into the Parquet reader)."""
    top = degrees.orderBy(F.desc("connections"), F.asc("id")).limit(1).first()
    if top is None:
        return degrees.select("id", F.lit(None).cast("string").alias("name"), "connections").limit(0)
    name = names.where(F.col("id") == F.lit(top["id"])).agg(F.min("name").alias("name"))
    return name.select(F.lit(top["id"]).alias("id"), "name",
                       F.lit(top["connections"]).cast("bigint").alias("connections"))


_DEGREES_CTE = """
degrees AS (
  SELECT split_part(value, ' ', 1) AS id,
         CAST(sum(length(value) - length(replace(value, ' ', ''))) AS BIGINT) AS connections
  FROM graph_lines GROUP BY 1)
"""

NODE_DEGREES_SQL = f"WITH {_DEGREES_CTE} SELECT id, connections FROM degrees"

MOST_CONNECTED_NODE_SQL = f"""
WITH {_DEGREES_CTE},
top AS (SELECT id, connections FROM degrees ORDER BY connections DESC, id LIMIT 1)
SELECT top.id, (SELECT min(name) FROM graph_names n WHERE n.id = top.id) AS name, top.connections
FROM top
"""


def most_connected_message(most: DataFrame) -> DataFrame:
    """The announcement line of the most connected node."""
    return most.select(format_line("Most popular hero is %s with %d of connections",
                                   F.coalesce(F.col("name"), F.lit("")),
                                   F.col("connections")).alias("message"))


MOST_CONNECTED_MESSAGE_SQL = f"""
WITH {_DEGREES_CTE},
top AS (SELECT id, connections FROM degrees ORDER BY connections DESC, id LIMIT 1)
SELECT 'Most popular hero is ' || coalesce((SELECT min(name) FROM graph_names n WHERE n.id = top.id), '')
       || ' with ' || CAST(top.connections AS VARCHAR) || ' of connections' AS message
FROM top
"""


def least_connected_nodes(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Every node at the least degree, one row per name row (null name when
    it has none), by name descending with nulls last."""
    # Degrees are staged: the minimum and the rows at it both read them.
    lowest = rows_at_minimum(stage(degrees, "degrees"), "connections")
    return (lowest.join(names, "id", "left")
            .select("id", "name", "connections")
            .orderBy(F.col("name").desc_nulls_last(), F.col("id")))


LEAST_CONNECTED_NODES_SQL = f"""
WITH {_DEGREES_CTE}
SELECT d.id, n.name, d.connections
FROM degrees d LEFT JOIN graph_names n ON d.id = n.id
WHERE d.connections = (SELECT min(connections) FROM degrees)
ORDER BY n.name DESC NULLS LAST, d.id
"""


def min_degree_summary(degrees: DataFrame) -> DataFrame:
    """The least degree and how many nodes have it."""
    return (degrees.groupBy("connections").agg(F.count(F.lit(1)).alias("n_nodes"))
            .orderBy("connections").limit(1))


MIN_DEGREE_SUMMARY_SQL = f"""
WITH {_DEGREES_CTE}
SELECT connections, count(*) AS n_nodes FROM degrees
GROUP BY connections ORDER BY connections LIMIT 1
"""

NODE_DEGREES_TRIMMED_SQL = """
WITH t AS (SELECT trim(value) AS v FROM graph_lines WHERE trim(value) <> '')
SELECT split_part(v, ' ', 1) AS id,
       CAST(sum(len(string_split_regex(v, ' +')) - 1) AS BIGINT) AS connections
FROM t GROUP BY 1
"""

_EDGES_CTE = """
t AS (SELECT string_split_regex(trim(value), ' +') AS f FROM graph_lines WHERE trim(value) <> ''),
edges AS (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM t)
"""

GRAPH_EDGE_LIST_SQL = f"""
WITH {_EDGES_CTE}
SELECT src, dst, count(*) AS n FROM edges GROUP BY src, dst
"""

UNDIRECTED_DEGREE_SQL = f"""
WITH {_EDGES_CTE},
links AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst)
SELECT id, count(*) AS degree FROM (SELECT a AS id FROM links UNION ALL SELECT b FROM links)
GROUP BY id
"""

DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {_EDGES_CTE},
links AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
adj AS (SELECT a AS s, b AS d FROM links UNION ALL SELECT b, a FROM links),
bfs(id, hops) AS (
  SELECT '1', 0
  UNION
  SELECT adj.d, bfs.hops + 1 FROM bfs JOIN adj ON adj.s = bfs.id WHERE bfs.hops < 64)
SELECT id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY id
"""


def hops_from_start(spark: SparkSession, lines: DataFrame, start: str = "1") -> DataFrame:
    """Least number of co-appearance links from ``start`` to every node it
    reaches."""
    links = g.undirected_links(g.edge_list(lines))
    return g.hops_from(spark, links, start)


def components(lines: DataFrame) -> DataFrame:
    """Connected component (least member id) and its size for every node."""
    links = g.undirected_links(g.edge_list(lines))
    return g.connected_components(g.graph_nodes(lines), links)


def ranks(lines: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every node of the directed graph (nodes: edge ends).

    The edge list is written once, since nodes, weights and degrees all read it."""
    edges = stage(g.edge_list(lines), "edges")
    nodes = edges.select(F.col("src").alias("id")).unionByName(
        edges.select(F.col("dst").alias("id"))).distinct()
    return g.pagerank(nodes, edges, damping)


def triangles(lines: DataFrame) -> DataFrame:
    """Per linked node: degree, triangles it belongs to, and the share of its
    pairs of neighbours that are linked (null with one neighbour)."""
    return g.triangle_counts(g.undirected_links(g.edge_list(lines)))


def core_depths(lines: DataFrame) -> DataFrame:
    """Per linked node: degree, and how deep it sits in the densely linked core."""
    return g.core_numbers(g.undirected_links(g.edge_list(lines)))


GRAPH_TRIANGLES_SQL = f"""
WITH {_EDGES_CTE},
links AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
degrees AS (SELECT id, count(*) AS degree FROM (SELECT a AS id FROM links UNION ALL SELECT b FROM links)
            GROUP BY id),
found AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM links x JOIN links y ON x.b = y.a
          JOIN links z ON z.a = x.a AND z.b = y.b),
corners AS (SELECT id, count(*) AS n FROM (SELECT p AS id FROM found UNION ALL SELECT q FROM found
                                           UNION ALL SELECT r FROM found) GROUP BY id)
SELECT d.id, degree, coalesce(n, 0) AS triangles,
       CASE WHEN degree > 1 THEN coalesce(n, 0) / (degree * (degree - 1) / 2) END AS clustering
FROM degrees d LEFT JOIN corners c ON c.id = d.id
"""
