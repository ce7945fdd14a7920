"""Graph operators over an edge table ``(src, dst)``.

* :func:`vertex_degrees` counts neighbour entries per source vertex.
* :func:`bfs_distances` runs a level-synchronous breadth-first search.  Only
  the frontier moves between levels: it is joined to the cached edge table,
  new vertices are those not yet visited, and every level is written once to
  the shared checkpoint folder, so a lost executor costs one level, not the
  whole search.  The level's size and the target test are observed while it
  is written.  Levels are written tables, so Spark knows their sizes and
  chooses between broadcasting and shuffling them.
* :func:`connected_components` alternates the large-star and small-star
  rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
  (SoCC 2014), until every vertex points straight at the least id of its
  component; it needs O(log^2 n) rounds, not one per hop of the diameter.
* :func:`pagerank` repeats one join and one aggregation until a bound on the
  distance to the solution is met.
* :func:`triangle_counts` follows links from the vertex with fewer neighbours to
  the one with more, so that a hub starts few of the paths to be closed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.session import cut_lineage, cut_lineage_measured


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``(hero_id, degree)``: non-NULL ``dst`` entries per ``src``, 0 when none."""
    return edges.groupBy(F.col("src").alias("hero_id")).agg(F.count("dst").alias("degree"))


@dataclass
class Separation:
    distance: int | None
    hits: int


def _links(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("dst").isNotNull()).select("src", "dst")


def bfs_levels(spark: SparkSession, edges: DataFrame, source: int, max_depth: int, target: int | None = None):
    """Yield ``(depth, frontier, frontier_rows, has_target)`` level by level from ``source``.

    ``frontier`` holds the ids first reached at ``depth`` (column ``id``), is
    written to the checkpoint folder, and excludes every id reached earlier.
    Stops at ``max_depth``, on an empty frontier, or right after the level
    that reaches ``target``.
    """
    links = _links(edges).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frontier = spark.createDataFrame([(source,)], "id bigint")
        frontier_rows = 1
        visited = frontier
        yield 0, frontier, frontier_rows, target == source
        if target is not None and target == source:
            return
        for depth in range(1, max_depth + 1):
            reached = links.join(frontier, links["src"] == frontier["id"])
            fresh = reached.select(F.col("dst").alias("id")).distinct()
            fresh = fresh.join(visited, "id", "left_anti")
            found = -1 if target is None else target
            frontier, stats = cut_lineage_measured(
                fresh,
                "bfs-level",
                n=F.count(F.lit(1)),
                hit=F.coalesce(F.max((F.col("id") == F.lit(found)).cast("int")), F.lit(0)),
            )
            frontier_rows = stats["n"]
            if frontier_rows == 0:
                return
            has_target = target is not None and stats["hit"] == 1
            yield depth, frontier, frontier_rows, has_target
            if has_target:
                return
            visited = visited.unionByName(frontier)
    finally:
        links.unpersist()


def bfs_distances(spark: SparkSession, edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """``(hero_id, distance)`` for every vertex within ``max_depth`` links of ``source``.

    Links are followed from ``src`` to ``dst`` as listed.  The source itself is
    at distance 0 even if it starts no line.
    """
    parts = [
        frontier.select(F.col("id").alias("hero_id"), F.lit(depth).cast("int").alias("distance"))
        for depth, frontier, _, _ in bfs_levels(spark, edges, source, max_depth)
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def degrees_of_separation(
    spark: SparkSession, edges: DataFrame, source: int, target: int, max_depth: int = 10
) -> Separation:
    """Distance from ``source`` to ``target`` and the links reaching it at that level.

    ``hits`` counts link rows (parallel entries each count) from vertices at
    distance ``d - 1`` to ``target``; it is not a count of shortest paths.
    ``(0, 0)`` when source is target; ``(None, 0)`` when not reached.
    """
    if source == target:
        return Separation(0, 0)
    previous = None
    for depth, frontier, _, has_target in bfs_levels(spark, edges, source, max_depth, target):
        if depth > 0 and has_target:
            into_target = _links(edges).where(F.col("dst") == F.lit(target))
            hits = into_target.join(previous, into_target["src"] == previous["id"]).count()
            return Separation(depth, hits)
        previous = frontier
    return Separation(None, 0)


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ``(hi, lo)`` pairs with hi > lo for every link, either direction."""
    links = _links(edges)
    return links.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least_neighbour = both.groupBy("u").agg(F.min("v").alias("m"))
    star = both.join(least_neighbour, "u").where(F.col("v") > F.col("u"))
    return star.select(
        F.col("v").alias("hi"), F.least(F.col("u"), F.col("m")).alias("lo")
    ).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    least_smaller = pairs.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = pairs.join(least_smaller, "hi")
    moved = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    anchors = least_smaller.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(anchors).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    several = pairs.groupBy("hi").count().where(F.col("count") > 1).limit(1).count() > 0
    if several:
        return False
    roots_with_parent = pairs.select(F.col("lo").alias("v")).join(
        pairs.select(F.col("hi").alias("v")), "v", "left_semi"
    )
    return roots_with_parent.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(hero_id, component_id)`` for every vertex; the id is the least in its component.

    Vertices are every ``src`` (also those without neighbours) and every
    non-NULL ``dst``; links join both ends whichever end lists them.
    """
    # A round that leaves the pair set unchanged has reached the star forest.
    # Count and checksum of each round are observed while it is written; the
    # exact star test only runs once they stop changing.
    fingerprint = {"n": F.count(F.lit(1)), "sum": F.coalesce(F.sum(F.hash("hi", "lo").cast("bigint")), F.lit(0))}
    pairs, before = cut_lineage_measured(undirected_pairs(edges), "components", **fingerprint)
    for _ in range(max_rounds):
        stars = cut_lineage(_large_star(pairs), "large-star")
        pairs, after = cut_lineage_measured(_small_star(stars), "small-star", **fingerprint)
        if after == before and _is_star_forest(pairs):
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    parent = pairs.select(F.col("hi").alias("hero_id"), F.col("lo").alias("component_id"))
    return all_vertices(edges).join(parent, "hero_id", "left").select(
        "hero_id", F.coalesce(F.col("component_id"), F.col("hero_id")).alias("component_id")
    )


def all_vertices(edges: DataFrame) -> DataFrame:
    """``(hero_id)``: every ``src``, also those without neighbours, and every non-NULL ``dst``."""
    ends = _links(edges).select(F.col("dst").alias("hero_id"))
    return edges.select(F.col("src").alias("hero_id")).unionByName(ends).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001, max_rounds: int = 200) -> DataFrame:
    """``(hero_id, pagerank)`` over all vertices; each value is within ``tolerance`` of the solution, relatively.

    Parallel links count each time.  The weight of vertices without links is
    shared out evenly.

    Ranks x solve x = b + M x, where b, the share every vertex has, and M have no
    negative entries.  If a round changes no rank by more than ``tolerance`` times
    b, the solution differs from the ranks by no more than ``tolerance`` times
    itself, because it is what M makes of b.
    """
    outgoing = _links(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    degree = _links(edges).groupBy(F.col("src").alias("_from")).agg(F.count(F.lit(1)).alias("degree"))
    weights = outgoing.join(degree, F.col("src") == F.col("_from")).select("src", "dst", (F.col("n") / F.col("degree")).alias("weight"))
    vertices = all_vertices(edges).join(degree, F.col("hero_id") == F.col("_from"), "left")
    ranks, seen = cut_lineage_measured(
        vertices.select("hero_id", F.col("degree").isNull().alias("open"), F.lit(1.0).alias("x")),
        "ranks", n=F.count(F.lit(1)), lost=F.count(F.when(F.col("open"), 1)),
    )
    # Ranks are kept as multiples of the even share 1 / n.
    total, lost = seen["n"], seen["lost"] or 0
    weights = weights.repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(max_rounds if total else 0):
            # Merged, not broadcast: the driver would collect every round's ranks.
            received = weights.join(ranks.hint("merge"), F.col("src") == F.col("hero_id")).groupBy("dst").agg(F.sum(F.col("x") * F.col("weight")).alias("s"))
            fresh = (1 - damping) + damping * (F.coalesce("s", F.lit(0.0)) + lost / total)
            moved = ranks.join(received.hint("merge"), F.col("hero_id") == F.col("dst"), "left").select("hero_id", "open", fresh.alias("x"), F.col("x").alias("before"))
            ranks, seen = cut_lineage_measured(
                moved, "ranks",
                change=F.max(F.abs(F.col("x") - F.col("before"))), lost=F.coalesce(F.sum(F.when(F.col("open"), F.col("x"))), F.lit(0.0)),
            )
            lost = seen["lost"]
            if seen["change"] <= tolerance * (1 - damping):
                break
        else:
            if total:
                raise RuntimeError("the ranks did not settle")
    finally:
        weights.unpersist()
    return ranks.select("hero_id", (F.col("x") / max(total, 1)).alias("pagerank"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``(hero_id, neighbours, triangles)`` for every vertex, whichever end lists a link.

    Repeated links count once and self-links are ignored.
    """
    pairs = cut_lineage(undirected_pairs(edges), "pairs")
    both = pairs.select(F.col("hi").alias("v")).unionByName(pairs.select(F.col("lo").alias("v")))
    degrees = cut_lineage(both.groupBy("v").agg(F.count(F.lit(1)).alias("neighbours")), "neighbours")

    def degree_of(end: str) -> DataFrame:
        return degrees.select(F.col("v").alias(end), F.col("neighbours").alias(f"n_{end}"))

    # No vertex has more than sqrt(2 x links) links to vertices with as many neighbours or more.
    up = F.struct("n_hi", "hi") > F.struct("n_lo", "lo")
    directed = cut_lineage(
        pairs.join(degree_of("hi"), "hi").join(degree_of("lo"), "lo").select(
            F.when(up, F.col("lo")).otherwise(F.col("hi")).alias("few"), F.when(up, F.col("hi")).otherwise(F.col("lo")).alias("many")
        ),
        "directed",
    )
    one, other = directed.select("few", F.col("many").alias("lo")), directed.select(F.col("few").alias("same"), F.col("many").alias("hi"))
    open_paths = one.join(other, (F.col("few") == F.col("same")) & (F.col("lo") < F.col("hi"))).select("few", "lo", "hi")
    corners = open_paths.join(pairs, ["lo", "hi"]).select(F.explode(F.array("few", "lo", "hi")).alias("corner"))
    triangles = corners.groupBy("corner").agg(F.count(F.lit(1)).alias("triangles"))
    counted = all_vertices(edges).join(degrees, F.col("hero_id") == F.col("v"), "left").join(triangles, F.col("hero_id") == F.col("corner"), "left")
    return counted.select("hero_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("neighbours", "triangles")])
