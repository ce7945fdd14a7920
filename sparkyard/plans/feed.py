"""Keeping the ratings feed usable: validation and the current-ratings table.

``validate_ratings`` tags every row with the first check it fails; the clean
and quarantine tables written from it together hold every input row exactly
once.  ``current_ratings`` keeps one rating per user and movie, the latest by
time and then by value, and can be maintained batch by batch with
:func:`sparkyard.operators.merge.merge_into`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators.merge import latest_per_key, merge_into, read_keyed
from sparkyard.session import scratch_path
from sparkyard.sources.tables import read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with ``reason``: the first failing check, NULL if none.

    Checks in order: 'rating_missing', 'rating_out_of_range' (not 1..5),
    'time_missing', 'unknown_movie'.  Users without a profile are accepted.
    """
    known = movies.select("movie_id", F.lit(True).alias("_known"))
    tagged = ratings.select(*RATING_COLUMNS).join(known, "movie_id", "left")
    reason = (
        F.when(F.col("rating").isNull(), "rating_missing")
        .when(~F.col("rating").between(1, 5), "rating_out_of_range")
        .when(F.col("rated_at").isNull(), "time_missing")
        .when(F.col("_known").isNull(), "unknown_movie")
    )
    return tagged.select(*RATING_COLUMNS, reason.alias("reason"))


def write_validated(validated: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean rows and the quarantined rows (with reason) to new folders."""
    validated.where(F.col("reason").isNull()).select(*RATING_COLUMNS).write.mode("errorifexists").parquet(clean_path)
    validated.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    spark = validated.sparkSession
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def ratings_validate(spark: SparkSession, ratings: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Validate, write both tables under ``out_dir``, and return their rows together."""
    clean, quarantine = write_validated(
        validate_ratings(ratings, movies), f"{out_dir}/clean", f"{out_dir}/quarantine"
    )
    return clean.select(*RATING_COLUMNS, F.lit(None).cast("string").alias("reason")).unionByName(quarantine)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): greatest ``rated_at``, then greatest rating."""
    usable = ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    return latest_per_key(usable, ["user_id", "movie_id"], ["rated_at", "rating"]).select(*RATING_COLUMNS)


def upsert_current_ratings(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of the feed into the keyed current-ratings table at ``table_path``."""
    usable = batch.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    merged = merge_into(spark, table_path, usable, ["user_id", "movie_id"], ["rated_at", "rating"])
    return merged.select(*RATING_COLUMNS)


def read_current_ratings(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current-ratings table that :func:`upsert_current_ratings` keeps, or None before its first batch."""
    table = read_keyed(spark, table_path, ["user_id", "movie_id"], ["rated_at", "rating"])
    return None if table is None else table.select(*RATING_COLUMNS)


RATINGS_VALIDATE_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
       CASE WHEN r.rating IS NULL THEN 'rating_missing'
            WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
            WHEN r.rated_at IS NULL THEN 'time_missing'
            WHEN m.movie_id IS NULL THEN 'unknown_movie' END AS reason
FROM ratings r LEFT JOIN movies m USING (movie_id)
"""

CURRENT_RATINGS_UPSERT_SQL = """
SELECT user_id, movie_id, ARG_MAX(rating, (rated_at, rating)) AS rating, MAX(rated_at) AS rated_at
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY user_id, movie_id
"""


def ratings_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_validate(
        spark,
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "movies"),
        scratch_path(spark, "ratings-validated"),
    )


def current_ratings_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed as one batch into a new current-ratings table."""
    return upsert_current_ratings(
        spark, scratch_path(spark, "current-ratings"), read_table(spark, data_dir, "ratings")
    )
