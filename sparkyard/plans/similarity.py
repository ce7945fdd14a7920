"""Movie-to-movie similarity from co-ratings.

``movie_similarities`` is the whole pair table.  ``similar_movies`` answers
for one movie without building the whole table: only the ratings of users who
rated that movie take part.  ``all_movies_top_similar`` ranks candidates per
movie with a windowed row number, which Spark limits per partition before the
shuffle.  ``export_movie_similarities`` writes the pair table as delimited
text that reads back to the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators.ranking import top_k, top_k_per_group
from sparkyard.operators.similarity import item_similarity, similarity_to
from sparkyard.plans.ratings import titles_for
from sparkyard.session import scratch_path
from sparkyard.sources.sinks import read_delimited, write_delimited
from sparkyard.sources.tables import read_table

PAIR_SCHEMA = "movie1 bigint, movie2 bigint, score double, num_pairs bigint"


def movie_similarities(ratings: DataFrame) -> DataFrame:
    """``(movie1, movie2, score, num_pairs)`` for every pair with a co-rating."""
    return item_similarity(ratings)


def similar_movies(
    ratings: DataFrame,
    movies: DataFrame,
    movie_id: int,
    min_score: float = 0.97,
    min_pairs: int = 50,
    k: int = 10,
) -> DataFrame:
    """``(rank, similar_id, title, score, num_pairs)``: best matches for ``movie_id``.

    Both thresholds are strict.  Ties rank by pair count, then by id.
    """
    candidates = similarity_to(ratings, movie_id).where(
        (F.col("score") > F.lit(min_score)) & (F.col("num_pairs") > F.lit(min_pairs))
    )
    order = [F.col("score").desc(), F.col("num_pairs").desc(), F.col("similar_id").asc()]
    best = top_k(candidates, order, k).withColumnRenamed("similar_id", "movie_id")
    named = titles_for(best, movies).withColumnRenamed("movie_id", "similar_id")
    return named.select("rank", "similar_id", "title", "score", "num_pairs").orderBy("rank")


def all_movies_top_similar(
    ratings: DataFrame, min_score: float = 0.97, min_pairs: int = 50, k: int = 10
) -> DataFrame:
    """``(movie_id, rank, similar_id, score, num_pairs)``: each movie's best ``k`` matches."""
    pairs = movie_similarities(ratings).where(
        (F.col("score") > F.lit(min_score)) & (F.col("num_pairs") > F.lit(min_pairs))
    )
    both = pairs.select(
        F.col("movie1").alias("movie_id"), F.col("movie2").alias("similar_id"), "score", "num_pairs"
    ).unionByName(
        pairs.select(
            F.col("movie2").alias("movie_id"), F.col("movie1").alias("similar_id"), "score", "num_pairs"
        )
    )
    order = [F.col("score").desc(), F.col("num_pairs").desc(), F.col("similar_id").asc()]
    ranked = top_k_per_group(both, ["movie_id"], order, k)
    return ranked.select("movie_id", F.col("rank").cast("int"), "similar_id", "score", "num_pairs")


def export_movie_similarities(spark: SparkSession, ratings: DataFrame, path: str) -> DataFrame:
    """Write the pair table sorted by ``(movie1, movie2)`` to ``path`` and read it back.

    Fails without touching anything if ``path`` exists.
    """
    pairs = movie_similarities(ratings).orderBy("movie1", "movie2")
    write_delimited(pairs, path)
    return read_delimited(spark, path, PAIR_SCHEMA).orderBy("movie1", "movie2")


_PAIRS_SQL = """
SELECT a.movie_id AS movie1, b.movie_id AS movie2,
       CASE WHEN SQRT(SUM(CAST(a.rating AS DOUBLE) * a.rating)) * SQRT(SUM(CAST(b.rating AS DOUBLE) * b.rating)) <> 0
            THEN SUM(CAST(a.rating AS DOUBLE) * b.rating)
                 / (SQRT(SUM(CAST(a.rating AS DOUBLE) * a.rating)) * SQRT(SUM(CAST(b.rating AS DOUBLE) * b.rating)))
            ELSE 0.0 END AS score,
       COUNT(*) AS num_pairs
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
WHERE a.rating IS NOT NULL AND b.rating IS NOT NULL
GROUP BY a.movie_id, b.movie_id
"""

MOVIE_SIMILARITIES_SQL = _PAIRS_SQL

EXPORT_MOVIE_SIMILARITIES_SQL = f"SELECT * FROM ({_PAIRS_SQL}) ORDER BY movie1, movie2"

# The single-movie report is run for the most rated title, id 1.
SIMILAR_MOVIES_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
c AS (SELECT CASE WHEN movie1 = 1 THEN movie2 ELSE movie1 END AS similar_id, score, num_pairs
      FROM p WHERE (movie1 = 1 OR movie2 = 1) AND score > 0.97 AND num_pairs > 50),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY score DESC, num_pairs DESC, similar_id) AS INTEGER) AS rank, * FROM c)
SELECT r.rank, r.similar_id, m.title, r.score, r.num_pairs
FROM r LEFT JOIN movies m ON m.movie_id = r.similar_id WHERE r.rank <= 10 ORDER BY r.rank
"""

ALL_MOVIES_TOP_SIMILAR_SQL = f"""
WITH p AS (SELECT * FROM ({_PAIRS_SQL}) WHERE score > 0.97 AND num_pairs > 50),
b AS (SELECT movie1 AS movie_id, movie2 AS similar_id, score, num_pairs FROM p
      UNION ALL SELECT movie2, movie1, score, num_pairs FROM p),
r AS (SELECT movie_id, CAST(ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY score DESC, num_pairs DESC, similar_id)
             AS INTEGER) AS rank, similar_id, score, num_pairs FROM b)
SELECT * FROM r WHERE rank <= 10
"""

# Movie used by the single-movie report: the most rated title.
DEFAULT_MOVIE_ID = 1


def movie_similarities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_similarities(read_table(spark, data_dir, "ratings"))


def similar_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_movies(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"), DEFAULT_MOVIE_ID
    )


def all_movies_top_similar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_movies_top_similar(read_table(spark, data_dir, "ratings"))


def export_movie_similarities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = scratch_path(spark, "movie-similarities")
    return export_movie_similarities(spark, read_table(spark, data_dir, "ratings"), target)
