"""One-pass approximate summaries.

Distinct counts use Spark's DataSketches HyperLogLog (``hll_sketch_agg``):
a group with few distinct values keeps them as an exact list of hash
coupons and only a large group switches to registers, so small groups are
counted exactly and large ones within about 0.8% (``lg_k = 14``).  Spark's
older ``approx_count_distinct`` has no such small-set mode; one register
collision among a dozen values is already an 8% error.

Heavy hitters use Spark's ``approx_top_k`` aggregate, a mergeable
frequent-items sketch: every task summarises its rows in a fixed-size map and
only the maps cross the shuffle, so the cost does not grow with the number of
distinct keys.  A key is reported when its estimate reaches three quarters of
the share threshold; with the sketch's error far below a quarter of the
threshold, every key at or above the share is reported and none below half of
it is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper limit Spark accepts for the number of tracked items.
MAX_TRACKED = 1_000_000

# Sketches of so many input partitions are merged by one task, before the last one merges the rest.
MERGED_AT_ONCE = 512

# Registers of a distinct-count sketch in its large-set mode: 2^14, about 0.8% error.
DISTINCT_LG_K = 14


def approx_distinct(column: str, lg_k: int = DISTINCT_LG_K):
    """Aggregate expression estimating the number of distinct non-NULL values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def heavy_hitters(df: DataFrame, column: str, share: float, item_name: str, count_name: str) -> DataFrame:
    """Keys of ``column`` whose estimated frequency is at least about ``share`` of all rows.

    Rows where ``column`` is NULL are not counted.  A share below one in ten
    thousand raises an error, because the sketch could not honour it.
    """
    k = max(10, math.ceil(2.0 / share))
    # The frequent-items error is a few times N / tracked; 100 / share keeps it
    # two orders of magnitude below the threshold.
    tracked = max(k, math.ceil(100.0 / share))
    if tracked > MAX_TRACKED:
        raise ValueError(f"share must be at least {100.0 / MAX_TRACKED:g}: a smaller one needs more tracked items than Spark allows")
    present = df.where(F.col(column).isNotNull()).select(column, F.spark_partition_id().alias("_part"))
    # Sketches are merged in two stages, so that no task merges those of all input partitions.
    partial = present.groupBy(F.floor(F.col("_part") / MERGED_AT_ONCE).alias("_group")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(`{column}`, {tracked})").alias("sketch")
    )
    summary = partial.agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")).select(
        "n", F.expr(f"approx_top_k_estimate(sketch, {k})").alias("top")
    )
    items = summary.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(0.75 * share) * F.col("n")).select(
        F.col("t.item").alias(item_name), F.col("t.count").cast("bigint").alias(count_name)
    )
