"""Train/test splits of the ratings feed and of keyed samples.

* ``holdout_per_user`` marks each user's ``start``-th to ``stop``-th rating in
  time order as test.
* ``kfold_split`` cuts the feed, in a global order, into ``k`` contiguous
  folds whose sizes differ by at most one.
* ``train_test_split`` draws a reproducible split from a hash of each key.

Positions come from :func:`sparkyard.operators.ranking.number_rows`, which
never funnels the data through a single task, so a heavy user or a huge feed
is still ranked in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.functions.hashing import keyed_uniform
from sparkyard.operators.ranking import number_rows, number_rows_within
from sparkyard.sources.tables import read_table


def _time_order(with_user_first: bool = False):
    order = [
        F.col("rated_at").asc_nulls_last(),
        F.col("movie_id").asc(),
        F.col("rating").asc_nulls_last(),
    ]
    if with_user_first:
        order.insert(1, F.col("user_id").asc())
    return order


def holdout_per_user(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 0) -> DataFrame:
    """Rows with their position within the user's time order and ``split``.

    Positions ``start..stop`` are 'test'.  With ``max_test > 0`` only the first
    ``max_test`` test rows in global time order stay 'test'.
    """
    rows = ratings.select("user_id", "movie_id", "rating", "rated_at")
    positioned = number_rows_within(rows, ["user_id"], _time_order())
    in_slice = F.col("position").between(start, stop)
    if max_test <= 0:
        return positioned.select(
            "user_id", "movie_id", "rating", "rated_at",
            F.col("position").cast("int").alias("position"),
            F.when(in_slice, "test").otherwise("train").alias("split"),
        )
    test = positioned.where(in_slice)
    train = positioned.where(~in_slice).withColumn("split", F.lit("train"))
    ranked = number_rows(test, _time_order(with_user_first=True) + [F.col("position").asc()], "_test_rank")
    capped = ranked.select(
        *positioned.columns,
        F.when(F.col("_test_rank") <= max_test, "test").otherwise("train").alias("split"),
    )
    both = train.unionByName(capped)
    return both.select(
        "user_id", "movie_id", "rating", "rated_at", F.col("position").cast("int").alias("position"), "split"
    )


def kfold_split(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Every row with ``fold`` in ``1..k``: contiguous blocks of a global order.

    With ``N`` rows, ``q = N div k`` and ``r = N mod k``, the first ``r`` folds
    hold ``q + 1`` rows and the rest ``q``.  Fold ``i`` tests on its block and
    trains on every other row.
    """
    rows = ratings.select("user_id", "movie_id", "rating", "rated_at")
    order = _time_order(with_user_first=True)
    positioned = number_rows(rows, order, "_pos", total_col="_n")
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = r * (q + 1)
    pos = F.col("_pos")
    fold = F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((pos - big - 1) / q) + 1
    )
    return positioned.select(
        "user_id", "movie_id", "rating", "rated_at", fold.cast("int").alias("fold")
    )


def train_test_split(df: DataFrame, key: str, seed: int = 42, train_share: float = 0.5) -> DataFrame:
    """``(key, split)``: 'train' when the keyed hash is below ``train_share``."""
    h = keyed_uniform(F.col(key), seed)
    return df.select(key, F.when(h < F.lit(train_share), "train").otherwise("test").alias("split"))


def split_rows(df: DataFrame, key: str, seed: int = 42, train_share: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` row sets of ``df`` under :func:`train_test_split`."""
    is_train = keyed_uniform(F.col(key), seed) < F.lit(train_share)
    return df.where(is_train), df.where(~is_train)


HOLDOUT_PER_USER_SQL = """
SELECT user_id, movie_id, rating, rated_at, CAST(position AS INTEGER) AS position,
       CASE WHEN position BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
        ORDER BY rated_at NULLS LAST, movie_id, rating NULLS LAST) AS position FROM ratings)
"""

HOLDOUT_SECOND_SLICE_SQL = """
SELECT user_id, movie_id, rating, rated_at, CAST(position AS INTEGER) AS position,
       CASE WHEN position BETWEEN 11 AND 20 THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
        ORDER BY rated_at NULLS LAST, movie_id, rating NULLS LAST) AS position FROM ratings)
"""

KFOLD_SPLIT_SQL = """
WITH p AS (SELECT user_id, movie_id, rating, rated_at,
                  ROW_NUMBER() OVER (ORDER BY rated_at NULLS LAST, user_id, movie_id, rating NULLS LAST) AS pos,
                  COUNT(*) OVER () AS n FROM ratings),
f AS (SELECT *, n // 5 AS q, n % 5 AS r FROM p)
SELECT user_id, movie_id, rating, rated_at,
       CAST(CASE WHEN pos <= r * (q + 1) THEN (pos - 1) // (q + 1) + 1
                 ELSE r + (pos - r * (q + 1) - 1) // q + 1 END AS INTEGER) AS fold
FROM f
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT point_id,
       CASE WHEN CAST(('0x' || SUBSTRING(MD5('42:' || CAST(point_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.5
            THEN 'train' ELSE 'test' END AS split
FROM regression_points
"""


def holdout_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_per_user(read_table(spark, data_dir, "ratings"))


def holdout_second_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 11th to 20th ratings in time order as test: the second hold-out slice."""
    return holdout_per_user(read_table(spark, data_dir, "ratings"), 11, 20)


def kfold_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kfold_split(read_table(spark, data_dir, "ratings"))


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(read_table(spark, data_dir, "regression_points"), "point_id")
