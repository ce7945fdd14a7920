"""What raters do over time: retention, taste, and what was known before each rating."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.plans.ratings import movie_genres
from sparkyard.session import cut_lineage, scratch_path
from sparkyard.sources.tables import read_table
from sparkyard.sources.versions import publish


def rater_retention(ratings: DataFrame) -> DataFrame:
    """``(cohort, months_later, cohort_size, active, retention)``: raters still active after their first month.

    A cohort are the users whose first rating falls in a month.
    """
    dated = ratings.where(F.col("rated_at").isNotNull())
    active = dated.select("user_id", F.trunc(F.to_date("rated_at"), "month").alias("month")).distinct()
    first = active.groupBy(F.col("user_id").alias("_user")).agg(F.min("month").alias("cohort"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.join(first, F.col("user_id") == F.col("_user")).groupBy("cohort", later.cast("int").alias("months_later"))
    counted = counts.agg(F.count(F.lit(1)).alias("active"))
    # All users of a cohort are active in its first month.
    size = F.first("active").over(Window.partitionBy("cohort").orderBy("months_later"))
    sized = counted.withColumn("cohort_size", size).withColumn("retention", F.col("active") / F.col("cohort_size"))
    return sized.select("cohort", "months_later", "cohort_size", "active", "retention").orderBy("cohort", "months_later")


def _earlier_ratings(rated: DataFrame, key: str, prefix: str) -> DataFrame:
    """For each ``key`` and time, number and mean of the ratings before that time.

    Sums run over whole days first and then within each day, so the ratings of a
    very popular key are spread over tasks.
    """
    times = rated.groupBy(F.col(key).alias("_key"), F.col("rated_at").alias("_at")).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    times = times.withColumn("day", F.to_date("_at"))
    days = times.groupBy(F.col("_key").alias("_of"), F.col("day").alias("_day")).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    by_day = Window.partitionBy("_of").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("_of", "_day", *[F.coalesce(F.sum(c).over(by_day), F.lit(0)).alias(f"{c}_days") for c in ("n", "s")])
    by_time = Window.partitionBy("_key", "day").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    within = times.select("_key", "day", "_at", *[F.coalesce(F.sum(c).over(by_time), F.lit(0)).alias(f"{c}_here") for c in ("n", "s")])
    both = within.join(before, (F.col("_key") == F.col("_of")) & (F.col("day") == F.col("_day")))
    n, total = F.col("n_days") + F.col("n_here"), F.col("s_days") + F.col("s_here")
    return both.select(F.col("_key").alias(key), F.col("_at").alias("rated_at"), n.alias(f"{prefix}_n"), F.when(n > 0, total / n).alias(f"{prefix}_mean"))


def rating_training_table(ratings: DataFrame, people: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating with what was known about its user and movie before it was given.

    ``user_n, user_mean, movie_n, movie_mean`` are over ratings with a smaller
    time, so ratings of the same instant do not tell on each other; ``age`` and
    ``release_year`` are those of the profile and the catalogue.
    """
    rated = ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull()).select("user_id", "movie_id", "rating", "rated_at")
    known = rated.join(_earlier_ratings(rated, "user_id", "user"), ["user_id", "rated_at"]).join(
        _earlier_ratings(rated, "movie_id", "movie"), ["movie_id", "rated_at"]
    )
    profiles = people.dropDuplicates(["user_id"]).select("user_id", "age")
    full = known.join(profiles, "user_id", "left").join(movies.select("movie_id", "release_year"), "movie_id", "left")
    return full.select("user_id", "movie_id", "rating", "rated_at", "user_n", "user_mean", "movie_n", "movie_mean", "age", "release_year")


def rater_segments(ratings: DataFrame, movies: DataFrame, tables_dir: str, segments: int = 8, seed: int = 42) -> DataFrame:
    """``(user_id, segment)``: raters of similar taste, by the genres of what they rate.

    A profile is each genre's share of the user's ratings; profiles are grouped
    by k-means.  Publishes the table ``segments`` below ``tables_dir`` with each
    segment's number of raters and mean profile.
    """
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id")
    counts = rated.join(movie_genres(movies), "movie_id").groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n"))
    # The catalogue has a few dozen genres.
    genres = sorted(r["genre"] for r in counts.select("genre").distinct().collect())
    spark = ratings.sparkSession
    if not genres:
        return spark.createDataFrame([], "user_id bigint, segment int")
    shares = [F.sum(F.when(F.col("genre") == g, F.col("n")).otherwise(0)) / F.sum("n") for g in genres]
    profiles = cut_lineage(counts.groupBy("user_id").agg(F.array(*shares).alias("profile")), "profiles")
    points = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=segments, seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
    found = cut_lineage(model.transform(points).select("user_id", "profile", (F.col("cluster") + 1).alias("segment")), "segments")
    means = found.groupBy("segment").agg(
        F.count(F.lit(1)).alias("raters"), *[F.avg(F.col("profile")[i]).alias(f"share_{i}") for i in range(len(genres))]
    )
    profile = F.map_from_arrays(F.array(*map(F.lit, genres)), F.array(*[f"share_{i}" for i in range(len(genres))]))
    publish(means.select("segment", "raters", profile.alias("mean_profile")), f"{tables_dir}/segments")
    return found.select("user_id", "segment")


RATER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, DATE_TRUNC('month', rated_at) AS month FROM ratings WHERE rated_at IS NOT NULL),
c AS (SELECT user_id, MIN(month) AS cohort FROM a GROUP BY user_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort),
r AS (SELECT cohort, CAST(DATE_DIFF('month', cohort, month) AS INTEGER) AS months_later, COUNT(*) AS active FROM a JOIN c USING (user_id) GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort, months_later, cohort_size, active, active / cohort_size AS retention
FROM r JOIN s USING (cohort) ORDER BY cohort, months_later
"""

RATING_TRAINING_TABLE_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL),
p AS (SELECT DISTINCT user_id, age FROM people)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
       COUNT(*) OVER u AS user_n, AVG(rating) OVER u AS user_mean, COUNT(*) OVER m AS movie_n, AVG(rating) OVER m AS movie_mean, p.age, movies.release_year
FROM r LEFT JOIN p USING (user_id) LEFT JOIN movies USING (movie_id)
WINDOW u AS (PARTITION BY r.user_id ORDER BY r.rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       m AS (PARTITION BY r.movie_id ORDER BY r.rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def rater_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rater_retention(read_table(spark, data_dir, "ratings"))


def rating_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (read_table(spark, data_dir, name) for name in ("ratings", "people", "movies"))
    return rating_training_table(*tables)


def rater_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, movies = read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    return rater_segments(ratings, movies, scratch_path(spark, "rater-segments"))
