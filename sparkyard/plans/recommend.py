"""Movie recommendations from an explicit-feedback factorisation model.

``pyspark.ml.recommendation.ALS`` does the distributed work: blocked
alternating least squares for fitting and a blocked top-k over factor
products for recommending.  Training rows are the ratings with a rating, as
delivered, so repeats count as extra observations.  ALS needs 32-bit ids;
they are cast on the way in and widened on the way out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkyard.operators.ranking import number_rows, top_k_per_group
from sparkyard.plans.feed import current_ratings, validate_ratings
from sparkyard.plans.ratings import titles_for
from sparkyard.plans.splits import holdout_per_user, kfold_split
from sparkyard.session import cut_lineage, scratch_path
from sparkyard.sources.tables import read_table
from sparkyard.sources.versions import publish

# Users the single-user report is run for in the scheduled job.
DEFAULT_USERS = (1, 2, 3)


def training_rows(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull()).select(
        F.col("user_id").cast("int").alias("user"),
        F.col("movie_id").cast("int").alias("item"),
        F.col("rating").cast("float").alias("rating"),
    )


def als_fit(
    ratings: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = 42, movie_blocks: int = 3
) -> ALSModel:
    """Fit explicit-feedback ALS on ``(user_id, movie_id, rating)`` rows.

    Every iteration sends a user's factors to each block of movies that holds one
    the user rated, so few blocks keep the shuffles small.  One task takes the
    ratings of a block; more blocks need less memory.  Their number changes the
    model by no more than rounding, as fitting starts from the users' factors.
    """
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed, numItemBlocks=movie_blocks,
        userCol="user", itemCol="item", ratingCol="rating",
        coldStartStrategy="nan", implicitPrefs=False,
    )
    return als.fit(training_rows(ratings))


def _flatten(recs: DataFrame) -> DataFrame:
    exploded = recs.select("user", F.posexplode("recommendations").alias("pos", "rec"))
    return exploded.select(
        F.col("user").cast("bigint").alias("user_id"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item").cast("bigint").alias("movie_id"),
        F.col("rec.rating").cast("float").alias("score"),
    )


def als_recommend(model: ALSModel, users: Sequence[int], movies: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, title, score)`` for the listed users.

    Movies a user already rated are not excluded; unknown users get no rows.
    """
    spark = movies.sparkSession
    wanted = spark.createDataFrame([(int(u),) for u in users], "user int")
    recs = _flatten(model.recommendForUserSubset(wanted, k))
    return titles_for(recs, movies).select("user_id", "rank", "movie_id", "title", "score")


def als_all_user_recommendations(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: top ``k`` movies for every rater."""
    model = als_fit(ratings)
    return _flatten(model.recommendForAllUsers(k))


def unseen_recommendations(model: ALSModel, seen: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: each user's best ``k`` movies that ``seen`` does not pair with them.

    ``seen`` has one row per user and movie.  A user who has seen ``m`` movies
    finds ``k`` others among the best ``k + m``, so users are asked for in groups
    of like activity and the rows made grow with the ratings, not with users
    times movies.
    """
    activity = cut_lineage(
        seen.groupBy(F.col("user_id").cast("int").alias("user")).agg(F.ceil(F.log2(F.count(F.lit(1)))).alias("doublings")), "activity"
    )
    recs = None
    # One group for each power of two.
    for (doublings,) in activity.select("doublings").distinct().orderBy("doublings").collect():
        users = activity.where(F.col("doublings") == doublings).select("user")
        part = _flatten(model.recommendForUserSubset(users, k + 2**doublings))
        recs = part if recs is None else recs.unionByName(part)
    if recs is None:
        return seen.sparkSession.createDataFrame([], "user_id bigint, rank int, movie_id bigint, score float")
    fresh = recs.drop("rank").join(seen.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    best = top_k_per_group(fresh, ["user_id"], [F.col("score").desc(), F.col("movie_id").asc()], k)
    return best.select("user_id", "rank", "movie_id", "score")


def movie_recommendation_refresh(spark: SparkSession, ratings: DataFrame, movies: DataFrame, tables_dir: str, k: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, title, score)``: ten unseen movies for every rater, published.

    Replaces three tables below ``tables_dir``: ``quarantine`` (rejected ratings
    with their reason), ``current_ratings`` and ``recommendations``; readers use
    :func:`sparkyard.sources.versions.read_published`.
    """
    checked = cut_lineage(validate_ratings(ratings, movies), "checked-ratings")
    publish(checked.where(F.col("reason").isNotNull()), f"{tables_dir}/quarantine")
    current = publish(current_ratings(checked.where(F.col("reason").isNull())), f"{tables_dir}/current_ratings")
    recs = unseen_recommendations(als_fit(current), current, k) if not current.isEmpty() else unseen_recommendations(None, current, k)
    titled = recs.join(movies.select("movie_id", "title"), "movie_id").select("user_id", "rank", "movie_id", "title", "score")
    return publish(titled, f"{tables_dir}/recommendations")


def recommendation_hit_rate(ratings: DataFrame, k: int = 10) -> DataFrame:
    """One row ``(n_users, hits, hit_rate, baseline_hits, baseline_hit_rate)``.

    The latest current rating of each user with two or more is held out.  A hit
    is a held-out movie among the user's ``k`` best unseen movies by the model
    trained on the rest, or among the ``k`` most rated ones for the baseline.
    """
    current = cut_lineage(current_ratings(ratings), "current-ratings")
    latest = current.groupBy("user_id").agg(F.max(F.struct("rated_at", "movie_id")).alias("last"), F.count(F.lit(1)).alias("n"))
    held = cut_lineage(latest.where(F.col("n") > 1).select("user_id", F.col("last.movie_id").alias("movie_id")), "held-out")
    train = cut_lineage(current.join(held, ["user_id", "movie_id"], "left_anti"), "training-ratings")
    n_users = held.count()
    if not n_users:
        return ratings.sparkSession.createDataFrame([(0, 0, None, 0, None)], _HIT_RATE_SCHEMA)
    hits = unseen_recommendations(als_fit(train), train, k).join(held, ["user_id", "movie_id"], "left_semi").count()

    popular = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    placed = cut_lineage(number_rows(popular, [F.col("n").desc(), F.col("movie_id").asc()], "place").select("movie_id", "place"), "popularity")
    # A held-out movie is listed if fewer than k more popular ones are new to the user.
    wanted = held.join(placed, "movie_id").select(F.col("user_id").alias("_user"), F.col("place").alias("wanted"))
    known = train.select("user_id", "movie_id").join(placed, "movie_id")
    ahead = wanted.join(known, F.col("_user") == F.col("user_id"), "left").groupBy("_user", "wanted")
    seen = ahead.agg(F.count(F.when(F.col("place") < F.col("wanted"), F.lit(1))).alias("seen"))
    baseline = seen.where(F.col("wanted") - 1 - F.col("seen") < k).count()
    return ratings.sparkSession.createDataFrame([(n_users, hits, hits / n_users, baseline, baseline / n_users)], _HIT_RATE_SCHEMA)


_HIT_RATE_SCHEMA = "n_users bigint, hits bigint, hit_rate double, baseline_hits bigint, baseline_hit_rate double"


def als_cross_validation(ratings: DataFrame, strengths: Sequence[float] = (0.01, 0.1, 0.3), k: int = 5) -> DataFrame:
    """``(reg, fold, n_test, n_cold, rmse, baseline_rmse, best)`` for each regularisation strength and fold.

    Every fold is predicted by a model of the other folds.  Rows whose user or
    movie these lack are counted in ``n_cold`` and left out of the errors.  The
    baseline predicts the mean training rating.  ``best`` marks the strength with
    the least mean error.  The folds are made and written once, with equal users
    and ratings side by side, so that they compress well in the shuffles of every fit.
    """
    rows = kfold_split(ratings.where(F.col("rating").isNotNull()), k).drop("rated_at")
    folds = cut_lineage(rows.hint("rebalance", "user_id").sortWithinPartitions("user_id", "rating"), "folds")
    sums = {r["fold"]: (r["s"], r["n"]) for r in folds.groupBy("fold").agg(F.sum("rating").alias("s"), F.count("rating").alias("n")).collect()}
    known = ~F.isnan(F.col("prediction"))
    measured = []
    for reg in strengths:
        for fold in sorted(sums):
            total, count = (sum(v[i] for f, v in sums.items() if f != fold) for i in (0, 1))
            if not count:
                continue
            model = als_fit(folds.where(F.col("fold") != fold), reg=reg)
            scored = model.transform(training_rows(folds.where(F.col("fold") == fold)))

            def rmse(prediction):
                return F.sqrt(F.avg(F.when(known, (prediction - F.col("rating")) ** 2)))

            row = scored.agg(
                F.count(F.when(known, F.lit(1))), F.count(F.when(~known, F.lit(1))), rmse(F.col("prediction")), rmse(F.lit(total / count))
            ).first()
            measured.append((float(reg), fold, *row))
    errors = {reg: [row[4] for row in measured if row[0] == reg and row[4] is not None] for reg in strengths}
    means = {reg: sum(found) / len(found) for reg, found in errors.items() if found}
    best = min(means, key=lambda reg: (means[reg], reg), default=None)
    schema = "reg double, fold int, n_test bigint, n_cold bigint, rmse double, baseline_rmse double, best boolean"
    return ratings.sparkSession.createDataFrame([(*row, row[0] == best) for row in measured], schema)


def als_holdout_rmse(ratings: DataFrame, start: int = 1, stop: int = 10) -> DataFrame:
    """One row ``(n_test, n_cold, rmse, baseline_rmse, train_rmse)``.

    Each user's ratings ``start..stop`` in time order are held out; the model
    is trained on the rest.  Test rows whose user or movie never appears in
    training are cold and only counted.  The baseline predicts the mean
    training rating; ``train_rmse`` is the model's error on its own training rows.
    """
    split = holdout_per_user(ratings.where(F.col("rating").isNotNull()), start, stop)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.where(F.col("split") == "train")
        test = split.where(F.col("split") == "test")
        model = als_fit(train)
        mean_rating = train.agg(F.avg("rating")).first()[0]
        scored = model.transform(training_rows(test))
        known = ~F.isnan(F.col("prediction"))
        err = F.col("prediction") - F.col("rating")
        base = F.lit(mean_rating) - F.col("rating")
        result = scored.agg(
            F.count(F.when(known, F.lit(1))).alias("n_test"),
            F.count(F.when(~known, F.lit(1))).alias("n_cold"),
            F.sqrt(F.avg(F.when(known, err * err))).alias("rmse"),
            F.sqrt(F.avg(F.when(known, base * base))).alias("baseline_rmse"),
        )
        fitted = model.transform(training_rows(train)).agg(F.sqrt(F.avg(err * err)).alias("train_rmse"))
        return _materialise(result, fitted)
    finally:
        split.unpersist()


def _materialise(*one_row: DataFrame) -> DataFrame:
    """Single-row results side by side as a small local frame, so they outlive cached inputs."""
    row = tuple(value for frame in one_row for value in frame.first())
    return one_row[0].sparkSession.createDataFrame([row], StructType([field for frame in one_row for field in frame.schema]))


def als_model_factors(spark: SparkSession, ratings: DataFrame, path: str) -> DataFrame:
    """Fit the model, save it at ``path`` for serving, and return its factors.

    Rows are ``(kind, id, features)`` with kind 'user' or 'movie', read back
    from the saved model.
    """
    model = als_fit(ratings)
    model.write().save(path)
    saved = ALSModel.load(path)
    users = saved.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("bigint").alias("id"), "features")
    items = saved.itemFactors.select(F.lit("movie").alias("kind"), F.col("id").cast("bigint").alias("id"), "features")
    return users.unionByName(items)


def als_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings")
    model = als_fit(ratings)
    return als_recommend(model, DEFAULT_USERS, read_table(spark, data_dir, "movies"))


def als_all_user_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return als_all_user_recommendations(read_table(spark, data_dir, "ratings"))


def als_holdout_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return als_holdout_rmse(read_table(spark, data_dir, "ratings"))


def als_model_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return als_model_factors(spark, read_table(spark, data_dir, "ratings"), scratch_path(spark, "als-model"))


def movie_recommendation_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, movies = read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    return movie_recommendation_refresh(spark, ratings, movies, scratch_path(spark, "recommendations"))


def recommendation_hit_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendation_hit_rate(read_table(spark, data_dir, "ratings"))


def als_cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return als_cross_validation(read_table(spark, data_dir, "ratings"))
