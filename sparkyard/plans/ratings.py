"""Reports over the ratings feed and the movie catalogue.

The feed arrives dirty: repeated rows, re-ratings, late rows, NULL ratings and
ids missing from the catalogue.  Unless a report says otherwise every row
counts as delivered.  Titles come from the catalogue through a left join, so
an unknown movie keeps its row with a NULL title; Spark broadcasts the
catalogue when its size estimate is below the broadcast threshold and falls
back to a shuffle join beyond it.  Aggregations run before joins wherever the
result allows, so joins see one row per movie or user instead of one per
rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators.lookup import attach_label
from sparkyard.operators.ranking import top_k
from sparkyard.operators.sketches import approx_distinct
from sparkyard.sources.tables import read_table


def _titles(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", "title")


def titles_for(few: DataFrame, movies: DataFrame) -> DataFrame:
    """``few`` (a handful of rows with ``movie_id``) with the catalogue title added.

    The ids of ``few`` are broadcast into a semi-join over the catalogue, so the
    catalogue is scanned once without a shuffle whatever its size, and the
    final outer join only sees matching titles.
    """
    wanted = _titles(movies).join(F.broadcast(few.select("movie_id")), "movie_id", "left_semi")
    return few.join(wanted, "movie_id", "left")


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull())


# --- counts ---------------------------------------------------------------


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``(rating, n)``: rows per star value, the NULL rating included, ascending."""
    return (
        ratings.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("rating").asc_nulls_first())
    )


RATING_HISTOGRAM_SQL = """
SELECT rating, COUNT(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""


def most_rated_movies(ratings: DataFrame) -> DataFrame:
    """``(movie_id, n)``: rows per movie, most rated first, ties by id."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("movie_id").asc())


MOST_RATED_MOVIES_SQL = """
SELECT movie_id, COUNT(*) AS n FROM ratings GROUP BY movie_id ORDER BY n DESC, movie_id
"""


def top_movies_named(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, movie_id, title, n)`` for the ``k`` most rated movies.

    Only the ``k`` winners are joined to the catalogue.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    best = top_k(counts, [F.col("n").desc(), F.col("movie_id").asc()], k)
    named = titles_for(best, movies)
    return named.select("rank", "movie_id", "title", "n").orderBy("rank")


TOP_MOVIES_NAMED_SQL = """
WITH c AS (SELECT movie_id, COUNT(*) AS n FROM ratings GROUP BY movie_id),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, n FROM c)
SELECT r.rank, r.movie_id, m.title, r.n FROM r LEFT JOIN movies m USING (movie_id)
WHERE r.rank <= 10 ORDER BY r.rank
"""


# --- per-movie statistics -------------------------------------------------


def movie_stats(ratings: DataFrame) -> DataFrame:
    """``(movie_id, n, avg_rating)`` over rows with a rating."""
    return _rated(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(movie_id, title, n, avg_rating)`` for every movie with a rating."""
    stats = movie_stats(ratings)
    return stats.join(_titles(movies), "movie_id", "left").select(
        "movie_id", "title", "n", "avg_rating"
    )


MOVIE_RATING_STATS_SQL = """
SELECT s.movie_id, m.title, s.n, s.avg_rating
FROM (SELECT movie_id, COUNT(*) AS n, AVG(rating) AS avg_rating
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) s
LEFT JOIN movies m USING (movie_id)
"""


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_count: int = 100, k: int = 20) -> DataFrame:
    """``(rank, movie_id, title, n, avg_rating)``: best averages among movies with ``min_count`` ratings."""
    stats = movie_stats(ratings).where(F.col("n") >= min_count)
    order = [F.col("avg_rating").desc(), F.col("n").desc(), F.col("movie_id").asc()]
    best = top_k(stats, order, k)
    named = titles_for(best, movies)
    return named.select("rank", "movie_id", "title", "n", "avg_rating").orderBy("rank")


TOP_RATED_MOVIES_SQL = """
WITH s AS (SELECT movie_id, COUNT(*) AS n, AVG(rating) AS avg_rating
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING COUNT(*) >= 100),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_rating DESC, n DESC, movie_id) AS INTEGER) AS rank, * FROM s)
SELECT r.rank, r.movie_id, m.title, r.n, r.avg_rating FROM r LEFT JOIN movies m USING (movie_id)
WHERE r.rank <= 20 ORDER BY r.rank
"""


def movie_genres(movies: DataFrame) -> DataFrame:
    """``(movie_id, genre)``: each movie's distinct genres."""
    genres = F.explode(F.array_distinct(F.split("genres", r"\|")))
    return movies.where(F.col("genres").isNotNull()).select("movie_id", genres.alias("genre"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(genre, n, avg_rating, movies)`` over the '|'-separated genres of each movie.

    Ratings are first reduced to one row per movie (count and sum), then
    joined to the movie's distinct genres, so the join and the genre
    aggregation see one row per movie and genre.
    """
    per_movie = _rated(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("total")
    )
    joined = per_movie.join(movie_genres(movies), "movie_id")
    return joined.groupBy("genre").agg(
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
        F.count(F.lit(1)).alias("movies"),
    )


GENRE_RATING_STATS_SQL = """
WITH g AS (SELECT DISTINCT movie_id, UNNEST(STRING_SPLIT(genres, '|')) AS genre
           FROM movies WHERE genres IS NOT NULL)
SELECT g.genre, COUNT(*) AS n, AVG(r.rating) AS avg_rating, COUNT(DISTINCT r.movie_id) AS movies
FROM ratings r JOIN g USING (movie_id) WHERE r.rating IS NOT NULL GROUP BY g.genre
"""


def avg_rating_by_age(ratings: DataFrame, people: DataFrame) -> DataFrame:
    """``(age, raters, n, avg_rating)`` by the rater's profile age, NULL age first.

    Ratings are reduced to one row per user before the join with one profile
    per user, so every joined row is a distinct rater.
    """
    per_user = _rated(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("total")
    )
    profiles = people.select("user_id", "age").dropDuplicates(["user_id"])
    joined = per_user.join(profiles, "user_id")
    return (
        joined.groupBy("age")
        .agg(
            F.count(F.lit(1)).alias("raters"),
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
        .orderBy(F.col("age").asc_nulls_first())
    )


AVG_RATING_BY_AGE_SQL = """
WITH p AS (SELECT user_id, MIN(age) AS age FROM people GROUP BY user_id)
SELECT p.age, COUNT(DISTINCT r.user_id) AS raters, COUNT(*) AS n, AVG(r.rating) AS avg_rating
FROM ratings r JOIN p USING (user_id) WHERE r.rating IS NOT NULL
GROUP BY p.age ORDER BY p.age NULLS FIRST
"""


def user_movie_lists(ratings: DataFrame) -> DataFrame:
    """``(user_id, movies, n)``: each user's movie ids, sorted, one entry per row."""
    return ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_list("movie_id")).alias("movies"), F.count(F.lit(1)).alias("n")
    )


USER_MOVIE_LISTS_SQL = """
SELECT user_id, LIST(movie_id ORDER BY movie_id) AS movies, COUNT(*) AS n FROM ratings GROUP BY user_id
"""


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with its movie title, NULL when the catalogue lacks the id."""
    return ratings.join(_titles(movies), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "rated_at", "title"
    )


def ratings_with_titles_lookup(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The same rows as :func:`ratings_with_titles`, with the title as the last column of a label lookup."""
    named = attach_label(ratings, "movie_id", movies, "movie_id", "title")
    return named.select("user_id", "movie_id", "rating", "rated_at", "title")


RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title FROM ratings r LEFT JOIN movies m USING (movie_id)
"""


def ratings_per_month(ratings: DataFrame) -> DataFrame:
    """``(month, n, raters, avg_rating)`` by calendar month of ``rated_at``.

    Rows are first reduced to one per (month, user), so distinct raters are
    a plain count and no row is duplicated to count them.
    """
    dated = ratings.where(F.col("rated_at").isNotNull()).select(
        F.trunc(F.to_date("rated_at"), "month").alias("month"), "user_id", "rating"
    )
    per_user = dated.groupBy("month", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rating").cast("bigint")).alias("total"),
        F.count("rating").alias("rated"),
    )
    return (
        per_user.groupBy("month")
        .agg(
            F.sum("n").alias("n"),
            F.count(F.lit(1)).alias("raters"),
            F.try_divide(F.sum("total").cast("double"), F.sum("rated")).alias("avg_rating"),
        )
        .orderBy("month")
    )


RATINGS_PER_MONTH_SQL = """
SELECT CAST(DATE_TRUNC('month', rated_at) AS DATE) AS month, COUNT(*) AS n,
       COUNT(DISTINCT user_id) AS raters, AVG(rating) AS avg_rating
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""


# --- approximate statistics ----------------------------------------------


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """``(movie_id, approx_raters)``: sketch estimate of distinct raters per movie."""
    return ratings.groupBy("movie_id").agg(approx_distinct("user_id").alias("approx_raters"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``(movie_id, n, p50, p90)`` from a mergeable quantile summary per movie.

    ``accuracy`` 1000 bounds the rank error by 0.1% of a movie's ratings,
    ten times inside the 1% the report promises, while keeping each movie's
    summary small.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    per_movie = _rated(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_movie.select(
        "movie_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


# --- jobs over a data folder ---------------------------------------------


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(read_table(spark, data_dir, "ratings"))


def most_rated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_rated_movies(read_table(spark, data_dir, "ratings"))


def top_movies_named_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_movies_named(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def movie_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_stats(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def top_rated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def genre_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_rating_stats(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def avg_rating_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_rating_by_age(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "people"))


def user_movie_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_movie_lists(read_table(spark, data_dir, "ratings"))


def ratings_with_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_with_titles(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def ratings_with_titles_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_with_titles_lookup(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def ratings_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_per_month(read_table(spark, data_dir, "ratings"))


def approx_distinct_raters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_raters(read_table(spark, data_dir, "ratings"))


def approx_rating_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_rating_quantiles(read_table(spark, data_dir, "ratings"))
