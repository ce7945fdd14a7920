"""For every vertex, the vertices it is not linked to that share most neighbours with it.

Shared neighbours are counted by joining links at the neighbour, which makes a row
for every pair of its neighbours.  That grows with the square of a hub's links, so
the largest hubs are left out of the join.  Each vertex carries instead the set of
hubs it is linked to, as the bits of a number: two vertices share as many hubs as
their sets have bits in common.

Vertices that share nothing but hubs are found through lists, one for each set of
hubs, of the vertices linked to all of them, by id.  A vertex reads the beginning of
the lists of its own sets.  It needs no more than ``k`` entries besides itself and the
vertices it is linked to: whatever comes later in a list shares no more hubs than those
before it and has a greater id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.operators.graph import undirected_pairs
from sparkyard.operators.ranking import number_rows_within, top_k_per_group
from sparkyard.session import cut_lineage

# Links from which a vertex may count as a hub.
BLOCK_LINKS = 1000
# The largest hubs, no more than these; a vertex linked to h of them has 2^h sets.
_MOST_HUBS = 16


def _with_hubs(both: DataFrame, block_links: int) -> tuple[DataFrame, DataFrame]:
    """Links ``(v, w, bit)``, ``bit`` being that of hub ``w`` or NULL, and vertices ``(v, n, bits, hubs)``."""
    sizes = both.groupBy("v").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_links)
    largest = sizes.orderBy(F.desc("n"), "v").limit(_MOST_HUBS).collect()
    marks = both.sparkSession.createDataFrame([(row["v"], 1 << i) for i, row in enumerate(largest)], "w bigint, bit bigint")
    links = both.join(F.broadcast(marks), "w", "left").select("v", "w", "bit")
    vertices = links.groupBy("v").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list("bit").alias("bits"), F.coalesce(F.sum("bit"), F.lit(0)).alias("hubs")
    )
    return links, cut_lineage(vertices, "vertices")


def _through_hubs(vertices: DataFrame, k: int) -> DataFrame:
    """``(hero_id, suggested_id, near, hubs)``: for each vertex, the beginning of the list of each of its sets of hubs."""
    every_set = F.aggregate(
        "bits", F.array(F.lit(0).cast("bigint")), lambda sets, bit: F.concat(sets, F.transform(sets, lambda s: s.bitwiseOR(bit)))
    )
    # Lists are cut at powers of two, so that few different beginnings are made.
    doublings = F.ceil(F.log2(F.col("n") + k + 1)).cast("int").alias("doublings")
    sets = vertices.where(F.col("hubs") > 0).select("v", "hubs", doublings, F.explode(every_set).alias("shared")).where(F.col("shared") > 0)
    sets = cut_lineage(sets, "hub-sets")
    listed = number_rows_within(sets.select("shared", F.col("v").alias("suggested_id"), F.col("hubs").alias("others")), ["shared"], [F.col("suggested_id")])
    beginnings = sets.select("shared", "doublings").distinct().join(listed, "shared").where(F.col("position") <= F.pow(F.lit(2), "doublings"))
    return sets.join(beginnings, ["shared", "doublings"]).select(
        F.col("v").alias("hero_id"), "suggested_id", F.lit(0).alias("near"), F.bit_count(F.col("hubs").bitwiseAND(F.col("others"))).alias("hubs")
    )


def most_common_neighbours(edges: DataFrame, k: int = 10, block_links: int = BLOCK_LINKS) -> DataFrame:
    """``(hero_id, rank, suggested_id, common)``: up to ``k`` unlinked vertices for each vertex.

    ``common``, at least 1, is the number of vertices linked to both; ties go to
    the smaller id.  Links count once and in both directions; self-links do not.
    The largest vertices with more than ``block_links`` links are the hubs.
    """
    pairs = cut_lineage(undirected_pairs(edges), "pairs")
    both = pairs.select(F.col("hi").alias("v"), F.col("lo").alias("w")).unionByName(pairs.select(F.col("lo").alias("v"), F.col("hi").alias("w")))
    links, vertices = _with_hubs(both, block_links)

    near = cut_lineage(links.where(F.col("bit").isNull()).join(vertices, "v").select("v", "w", "hubs"), "links")
    one = near.select("w", F.col("v").alias("hero_id"), "hubs")
    other = near.select("w", F.col("v").alias("suggested_id"), F.col("hubs").alias("others"))
    # Merged, because a broadcast would leave all pairs to the few tasks that read the links.
    shared = one.hint("merge").join(other, "w").select(
        "hero_id", "suggested_id", F.lit(1).alias("near"), F.bit_count(F.col("hubs").bitwiseAND(F.col("others"))).alias("hubs")
    )
    found = shared.unionByName(_through_hubs(vertices, k)).where(F.col("hero_id") != F.col("suggested_id")).withColumn("linked", F.lit(False))
    linked = both.select(F.col("v").alias("hero_id"), F.col("w").alias("suggested_id"), F.lit(0).alias("near"), F.lit(0).alias("hubs"), F.lit(True).alias("linked"))
    # Dealt by vertex once, for the counts and for the ranks.
    counted = found.unionByName(linked).repartition("hero_id").groupBy("hero_id", "suggested_id").agg(
        (F.sum("near") + F.max("hubs")).cast("bigint").alias("common"), F.max("linked").alias("linked")
    )
    best = top_k_per_group(counted.where(~F.col("linked")), ["hero_id"], [F.desc("common"), F.col("suggested_id")], k)
    return best.select("hero_id", "rank", "suggested_id", "common")
