"""Physical-plan properties: pushdown, pruning, no Cartesian products, skew splits."""

from __future__ import annotations

import random
from contextlib import contextmanager

from pyspark.sql import functions as F

from sparkyard.operators.similarity import co_rating_sums, item_similarity
from sparkyard.plans import ratings, similarity, splits, weather
from sparkyard.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def _conf(spark, **values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_station_filter_reaches_the_scan(spark, small_dir):
    df = weather.station_min_temp(read_table(spark, small_dir, "observations"))
    plan = df._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(measure), EqualTo(measure,TMIN)" in plan


def test_histogram_reads_only_the_rating_column(spark, small_dir):
    df = ratings.rating_histogram(read_table(spark, small_dir, "ratings"))
    plan = df._jdf.queryExecution().toString()
    assert "ReadSchema: struct<rating:int>" in plan


def test_no_cartesian_products(spark, small_dir):
    r = read_table(spark, small_dir, "ratings")
    for df in (similarity.movie_similarities(r), splits.kfold_split(r), splits.holdout_per_user(r)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_similar_limits_each_group_before_the_shuffle(spark, small_dir):
    df = similarity.all_movies_top_similar(read_table(spark, small_dir, "ratings"), 0.5, 1)
    assert "WindowGroupLimit" in _plan(df)


def test_hot_user_is_split_in_the_co_rating_join(spark):
    rng = random.Random(3)
    # Made-up ratings: user 1 holds most of the rows.
    rows = [(1, m, rng.randint(1, 5)) for m in range(1, 2500)]
    rows += [(u, rng.randint(1, 1500), rng.randint(1, 5)) for u in range(2, 300) for _ in range(6)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int").repartition(8)
    with _conf(
        spark,
        **{
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        },
    ):
        total = item_similarity(df).agg(F.sum("num_pairs").alias("n"))
        assert total.collect()[0]["n"] == sum(
            k * (k - 1) // 2 for k in _per_user_counts(rows).values()
        ) - _same_movie_pairs(rows)
        assert "SortMergeJoin(skew=true)" in _plan(total)


def _per_user_counts(rows):
    counts: dict[int, int] = {}
    for u, _, _ in rows:
        counts[u] = counts.get(u, 0) + 1
    return counts


def _same_movie_pairs(rows):
    """Row pairs of one user on the same movie: they are not co-ratings."""
    seen: dict[tuple[int, int], int] = {}
    for u, m, _ in rows:
        seen[(u, m)] = seen.get((u, m), 0) + 1
    return sum(c * (c - 1) // 2 for c in seen.values())


def test_heavy_users_are_dealt_into_blocks(spark):
    rng = random.Random(4)
    # Made-up ratings: user 1 has many times the block size.
    rows = [(1, m, rng.randint(1, 5)) for m in range(900)] + [(u, rng.randint(1, 99), 3) for u in range(2, 80) for _ in range(5)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    order = ["item1", "item2"]
    whole = co_rating_sums(df).orderBy(*order).collect()
    assert co_rating_sums(df, block_rows=100).orderBy(*order).collect() == whole
