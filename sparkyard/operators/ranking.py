"""Ordered top-k and distributed row numbering.

``top_k`` keeps Spark's ``TakeOrderedAndProject`` plan: every task keeps only
its best ``k`` rows, so the final merge sees ``k x tasks`` rows whatever the
input size.  ``top_k_per_group`` uses a ``row_number`` window with a rank
filter, which Spark turns into a per-partition group limit before the shuffle.

``number_rows`` gives every row its 1-based position in a total order without
an unpartitioned window (which would run in a single task): rows are
range-partitioned and sorted, each task numbers its own rows, and a table with
one row per partition supplies the offsets.  ``number_rows_within`` derives
positions inside groups from the global ones, so a group holding a large share
of the rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkyard.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered ``1..k`` in ``rank_col``.

    ``order`` must be a total order (end it on a unique key) for the result to
    be deterministic.  Only ``k`` rows reach the final numbering step.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *[c for c in best.columns])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """For every group, its first ``k`` rows in ``order``, numbered ``1..k``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    total_col: str | None = None,
) -> DataFrame:
    """Every row with its 1-based position in ``order`` over the whole frame.

    Rows that tie on every ordering column may swap positions; include all
    columns in ``order`` when ties must be broken by content.  With
    ``total_col`` every row also carries the total row count.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Written once, because the offsets and the rows must see the same partitions.
    tagged = cut_lineage(
        ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
            "*",
            F.shiftright(F.col("_mid"), _ROW_BITS).alias("_part"),
            (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _ROW_BITS), _ROW_BITS)).alias("_idx"),
        ),
        "numbered",
    )
    # One row per partition: bounded by the partition count, so broadcasting
    # it is safe at any data size.
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
        F.sum("_n").over(everything).alias("_total"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    extra = [F.col("_total").alias(total_col)] if total_col else []
    return joined.select(
        *df.columns, (F.col("_before") + F.col("_idx") + F.lit(1)).alias(position_col), *extra
    )


def number_rows_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    position_col: str = "position",
) -> DataFrame:
    """Every row with its 1-based position in ``order`` within its ``group``.

    Positions come from a global numbering on ``group`` then ``order``; the
    group's first global position is subtracted.  The join back on the group
    key is skew-tolerant: the small side has one row per group.
    """
    keyed = cut_lineage(number_rows(df, [F.col(g).asc_nulls_first() for g in group] + list(order), "_gpos"), "grouped")
    keys = [f"_key{i}" for i in range(len(group))]
    firsts = keyed.groupBy(*[F.col(g).alias(k) for g, k in zip(group, keys)]).agg(
        F.min("_gpos").alias("_first")
    )
    joined = keyed.join(firsts, [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)])
    return joined.select(
        *df.columns,
        (F.col("_gpos") - F.col("_first") + F.lit(1)).alias(position_col),
    )
