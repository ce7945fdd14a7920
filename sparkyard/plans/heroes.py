"""Reports over the co-appearance graph of comic heroes.

The graph arrives as adjacency text (``hero_lines``): a hero id followed by
the ids it appeared with; a hero may be spread over several lines and hubs
usually are.  :func:`sparkyard.sources.adjacency.adjacency_edges` turns it into
one row per listed neighbour entry.  Degrees count entries as listed, repeats
and self-links included.  Names come from ``heroes`` only where a report shows
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators import graph
from sparkyard.operators.common_neighbours import most_common_neighbours
from sparkyard.operators.ranking import top_k
from sparkyard.sources.adjacency import adjacency_edges
from sparkyard.sources.tables import read_table


def hero_edges(hero_lines: DataFrame) -> DataFrame:
    """``(line_no, src, dst)``: one row per neighbour entry; NULL dst for a bare id."""
    return adjacency_edges(hero_lines)


def hero_degrees(hero_lines: DataFrame) -> DataFrame:
    """``(hero_id, degree)`` for every hero that starts a valid line."""
    return graph.vertex_degrees(hero_edges(hero_lines))


def hero_degree_histogram(hero_lines: DataFrame) -> DataFrame:
    """``(degree, heroes)``: how many heroes have each degree, by degree."""
    return (
        hero_degrees(hero_lines)
        .groupBy("degree")
        .agg(F.count(F.lit(1)).alias("heroes"))
        .orderBy("degree")
    )


def most_connected_hero(hero_lines: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(hero_id, name, degree)`` of the highest-degree hero, lowest id on ties."""
    best = top_k(hero_degrees(hero_lines), [F.col("degree").desc(), F.col("hero_id").asc()], 1)
    wanted = heroes.select("hero_id", "name").join(
        F.broadcast(best.select("hero_id")), "hero_id", "left_semi"
    )
    return best.join(wanted, "hero_id", "left").select("hero_id", "name", "degree")


def heroes_with_degree(hero_lines: DataFrame, heroes: DataFrame, degree: int = 1) -> DataFrame:
    """``(hero_id, name)`` of named heroes whose degree equals ``degree``."""
    matching = hero_degrees(hero_lines).where(F.col("degree") == F.lit(degree))
    return matching.join(heroes.select("hero_id", "name"), "hero_id").select("hero_id", "name")


def default_source(hero_lines: DataFrame) -> int:
    """The most connected hero (lowest id on ties): the natural start of a search."""
    best = top_k(hero_degrees(hero_lines), [F.col("degree").desc(), F.col("hero_id").asc()], 1)
    return best.first()["hero_id"]


def default_target(hero_lines: DataFrame) -> int:
    """The greatest hero id that starts a line."""
    return hero_edges(hero_lines).agg(F.max("src")).first()[0]


def hero_bfs_distances(spark: SparkSession, hero_lines: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """``(hero_id, distance)`` for heroes within ``max_depth`` links of ``source``."""
    return graph.bfs_distances(spark, hero_edges(hero_lines), source, max_depth)


def hero_distance_histogram(spark: SparkSession, hero_lines: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """``(distance, n)``: heroes at each distance from ``source``."""
    distances = hero_bfs_distances(spark, hero_lines, source, max_depth)
    return distances.groupBy("distance").agg(F.count(F.lit(1)).alias("n")).orderBy("distance")


def degrees_of_separation(
    spark: SparkSession, hero_lines: DataFrame, source: int, target: int, max_depth: int = 10
) -> DataFrame:
    """One row ``(distance, hits)`` from ``source`` to ``target``."""
    found = graph.degrees_of_separation(spark, hero_edges(hero_lines), source, target, max_depth)
    return spark.createDataFrame([(found.distance, found.hits)], "distance int, hits bigint")


def hero_components(hero_lines: DataFrame) -> DataFrame:
    """``(hero_id, component_id)``: least hero id of each hero's connected group."""
    return graph.connected_components(hero_edges(hero_lines))


def hero_pagerank(hero_lines: DataFrame, heroes: DataFrame) -> DataFrame:
    """``(hero_id, name, pagerank)``: importance of every hero, links from important ones weighing more.

    Links lead from the hero a line begins with to those it lists.
    """
    ranks = graph.pagerank(hero_edges(hero_lines))
    return ranks.join(heroes.select("hero_id", "name"), "hero_id", "left").select("hero_id", "name", "pagerank")


def hero_clustering(hero_lines: DataFrame) -> DataFrame:
    """``(hero_id, neighbours, triangles, clustering)``: how closely each hero's companions know each other.

    ``clustering`` is the share of pairs of neighbours that are linked, 0 with
    fewer than two neighbours.
    """
    counts = graph.triangle_counts(hero_edges(hero_lines))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return counts.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / pairs).otherwise(0.0))


def hero_suggested_links(hero_lines: DataFrame, heroes: DataFrame, k: int = 10) -> DataFrame:
    """``(hero_id, rank, suggested_id, name, common)``: heroes each hero never appeared with, by shared companions."""
    found = most_common_neighbours(hero_edges(hero_lines), k)
    names = heroes.select(F.col("hero_id").alias("suggested_id"), "name")
    return found.join(names, "suggested_id", "left").select("hero_id", "rank", "suggested_id", "name", "common")


# SQL stating the result.  The parse mirrors the adjacency reader: split on white-space
# runs, a valid line starts with an integer, later integer tokens are neighbours.
HERO_EDGES_SQL = r"""
WITH t AS (
  SELECT line_no, LIST_FILTER(REGEXP_SPLIT_TO_ARRAY(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS tokens
  FROM hero_lines),
v AS (
  SELECT line_no, CAST(tokens[1] AS BIGINT) AS src,
         LIST_TRANSFORM(LIST_FILTER(tokens[2:], lambda x: REGEXP_MATCHES(x, '^[+-]?[0-9]+$')), lambda x: CAST(x AS BIGINT)) AS nbrs
  FROM t WHERE LEN(tokens) > 0 AND REGEXP_MATCHES(tokens[1], '^[+-]?[0-9]+$'))
SELECT line_no, src, UNNEST(CASE WHEN LEN(nbrs) = 0 THEN [NULL::BIGINT] ELSE nbrs END) AS dst FROM v
"""

HERO_DEGREES_SQL = f"""
SELECT src AS hero_id, COUNT(dst) AS degree FROM ({HERO_EDGES_SQL}) GROUP BY src
"""

HERO_DEGREE_HISTOGRAM_SQL = f"""
SELECT degree, COUNT(*) AS heroes FROM ({HERO_DEGREES_SQL}) GROUP BY degree ORDER BY degree
"""

MOST_CONNECTED_HERO_SQL = f"""
SELECT d.hero_id, h.name, d.degree FROM ({HERO_DEGREES_SQL}) d LEFT JOIN heroes h USING (hero_id)
ORDER BY d.degree DESC, d.hero_id LIMIT 1
"""

HEROES_WITH_ONE_LINK_SQL = f"""
SELECT d.hero_id, h.name FROM ({HERO_DEGREES_SQL}) d JOIN heroes h USING (hero_id) WHERE d.degree = 1
"""

HERO_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT src, dst FROM ({HERO_EDGES_SQL}) WHERE dst IS NOT NULL),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
verts AS (SELECT src AS v FROM ({HERO_EDGES_SQL}) UNION SELECT dst FROM e),
reach(v, label) AS (
  SELECT v, v FROM verts
  UNION
  SELECT u.b, reach.label FROM reach JOIN u ON reach.v = u.a)
SELECT v AS hero_id, MIN(label) AS component_id FROM reach GROUP BY v
"""


HERO_CLUSTERING_SQL = f"""
WITH e AS (SELECT src, dst FROM ({HERO_EDGES_SQL}) WHERE dst IS NOT NULL),
u AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
verts AS (SELECT src AS v FROM ({HERO_EDGES_SQL}) UNION SELECT dst FROM e),
d AS (SELECT a AS v, COUNT(*) AS n FROM u GROUP BY a),
t AS (SELECT x.a AS v, COUNT(*) AS n FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT v AS hero_id, COALESCE(d.n, 0) AS neighbours, COALESCE(t.n, 0) AS triangles,
       CASE WHEN d.n > 1 THEN COALESCE(t.n, 0) / (d.n * (d.n - 1) / 2) ELSE 0.0 END AS clustering
FROM verts LEFT JOIN d USING (v) LEFT JOIN t USING (v)
"""

HERO_SUGGESTED_LINKS_SQL = f"""
WITH e AS (SELECT src, dst FROM ({HERO_EDGES_SQL}) WHERE dst IS NOT NULL AND src <> dst),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
c AS (SELECT x.a AS hero_id, y.a AS suggested_id, COUNT(*) AS common FROM u x JOIN u y ON x.b = y.b AND x.a <> y.a GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY hero_id ORDER BY common DESC, suggested_id) AS rank
      FROM c WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.a = c.hero_id AND u.b = c.suggested_id))
SELECT r.hero_id, CAST(r.rank AS INTEGER) AS rank, r.suggested_id, h.name, r.common
FROM r LEFT JOIN heroes h ON h.hero_id = r.suggested_id WHERE r.rank <= 10
"""

# The default search starts at the most connected hero and looks for the
# greatest hero id that starts a line.
DEFAULT_SOURCE_SQL = f"(SELECT hero_id FROM ({HERO_DEGREES_SQL}) ORDER BY degree DESC, hero_id LIMIT 1)"
DEFAULT_TARGET_SQL = f"(SELECT MAX(src) FROM ({HERO_EDGES_SQL}))"


def _bfs_sql(source, max_depth: int) -> str:
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({HERO_EDGES_SQL}) WHERE dst IS NOT NULL),
walk(id, d) AS (
  SELECT CAST({source} AS BIGINT), 0
  UNION
  SELECT e.dst, walk.d + 1 FROM walk JOIN e ON walk.id = e.src WHERE walk.d < {max_depth})
SELECT id AS hero_id, CAST(MIN(d) AS INTEGER) AS distance FROM walk GROUP BY id
"""


def hero_bfs_distances_sql(source=DEFAULT_SOURCE_SQL, max_depth: int = 10) -> str:
    """SQL stating the result of :func:`hero_bfs_distances` with the given parameters."""
    return _bfs_sql(source, max_depth)


def hero_distance_histogram_sql(source=DEFAULT_SOURCE_SQL, max_depth: int = 10) -> str:
    return f"""
SELECT distance, COUNT(*) AS n FROM ({_bfs_sql(source, max_depth)}) GROUP BY distance ORDER BY distance
"""


def degrees_of_separation_sql(source=DEFAULT_SOURCE_SQL, target=DEFAULT_TARGET_SQL, max_depth: int = 10) -> str:
    """SQL stating the result of :func:`degrees_of_separation` with the given parameters."""
    return f"""
WITH d AS ({_bfs_sql(source, max_depth)}),
t AS (SELECT distance FROM d WHERE hero_id = {target}),
links AS (SELECT src, dst FROM ({HERO_EDGES_SQL}) WHERE dst IS NOT NULL)
SELECT CAST((SELECT distance FROM t) AS INTEGER) AS distance,
       CAST(CASE WHEN (SELECT distance FROM t) IS NULL OR (SELECT distance FROM t) = 0 THEN 0
            ELSE (SELECT COUNT(*) FROM links JOIN d ON links.src = d.hero_id
                  WHERE links.dst = {target} AND d.distance = (SELECT distance FROM t) - 1) END AS BIGINT) AS hits
"""


HERO_BFS_DISTANCES_SQL = hero_bfs_distances_sql()
HERO_DISTANCE_HISTOGRAM_SQL = hero_distance_histogram_sql()
DEGREES_OF_SEPARATION_SQL = degrees_of_separation_sql()


def hero_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_edges(read_table(spark, data_dir, "hero_lines"))


def hero_degrees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_degrees(read_table(spark, data_dir, "hero_lines"))


def hero_degree_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_degree_histogram(read_table(spark, data_dir, "hero_lines"))


def most_connected_hero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_connected_hero(read_table(spark, data_dir, "hero_lines"), read_table(spark, data_dir, "heroes"))


def heroes_with_one_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heroes_with_degree(read_table(spark, data_dir, "hero_lines"), read_table(spark, data_dir, "heroes"), 1)


def hero_bfs_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "hero_lines")
    return hero_bfs_distances(spark, lines, default_source(lines))


def hero_distance_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "hero_lines")
    return hero_distance_histogram(spark, lines, default_source(lines))


def degrees_of_separation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "hero_lines")
    return degrees_of_separation(spark, lines, default_source(lines), default_target(lines))


def hero_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_components(read_table(spark, data_dir, "hero_lines"))


def hero_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_pagerank(read_table(spark, data_dir, "hero_lines"), read_table(spark, data_dir, "heroes"))


def hero_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_clustering(read_table(spark, data_dir, "hero_lines"))


def hero_suggested_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hero_suggested_links(read_table(spark, data_dir, "hero_lines"), read_table(spark, data_dir, "heroes"))
