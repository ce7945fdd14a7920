"""Model jobs: closed-form line, tree and factorisation quality against baselines."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from sparkyard.plans import recommend, regression, splits
from sparkyard.sources.tables import read_table


def test_closed_form_line_matches_spark_ml(spark, medium_dir):
    points = read_table(spark, medium_dir, "regression_points")
    slope, intercept = regression.elastic_net_line(points)
    usable = points.dropna(subset=["label", "feature"])
    data = VectorAssembler(inputCols=["feature"], outputCol="features").transform(usable)
    model = LinearRegression(maxIter=100, regParam=0.3, elasticNetParam=0.8, tol=1e-12).fit(data)
    assert math.isclose(model.coefficients[0], slope, rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(model.intercept, intercept, rel_tol=1e-6, abs_tol=1e-9)


def test_line_predictions_cover_the_test_half(spark, medium_dir):
    points = read_table(spark, medium_dir, "regression_points")
    preds = regression.linear_regression_predictions(points)
    split = splits.train_test_split(points, "point_id")
    test_ids = {
        r.point_id
        for r in split.where(F.col("split") == "test")
        .join(points.dropna(subset=["label", "feature"]), "point_id")
        .collect()
    }
    assert {r.point_id for r in preds.collect()} == test_ids


def test_keyed_split_is_stable_and_balanced(spark, medium_dir):
    points = read_table(spark, medium_dir, "regression_points")
    a = {(r.point_id, r.split) for r in splits.train_test_split(points, "point_id").collect()}
    b = {(r.point_id, r.split) for r in splits.train_test_split(points.repartition(7), "point_id").collect()}
    assert a == b
    share = sum(1 for _, s in a if s == "train") / len(a)
    assert 0.4 < share < 0.6


def test_tree_beats_mean_baseline(spark, medium_dir):
    sales = read_table(spark, medium_dir, "house_sales")
    preds = regression.house_price_tree_predictions(sales).collect()
    assert len({p.prediction for p in preds}) <= 32
    complete = sales.dropna(subset=regression.HOUSE_FEATURES + [regression.HOUSE_LABEL])
    train, _ = splits.split_rows(complete, "sale_id")
    mean = train.agg(F.avg(regression.HOUSE_LABEL)).first()[0]
    rmse = math.sqrt(sum((p.prediction - p.label) ** 2 for p in preds) / len(preds))
    base = math.sqrt(sum((mean - p.label) ** 2 for p in preds) / len(preds))
    assert rmse < base


def test_als_learns_a_planted_signal(spark):
    # Made-up ratings with an exact rank-2 structure: 3 + u.v with u, v in {-1, 1}^2.
    rng = random.Random(7)
    users = {u: (rng.choice((-1, 1)), rng.choice((-1, 1))) for u in range(1, 301)}
    items = {i: (rng.choice((-1, 1)), rng.choice((-1, 1))) for i in range(1, 101)}
    rows = []
    for u, (a, b) in users.items():
        for i, (c, d) in items.items():
            if rng.random() < 0.6:
                when = dt.datetime(2020, 1, 1) + dt.timedelta(minutes=rng.randrange(10**6))
                rows.append((u, i, 3 + a * c + b * d, when))
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at timestamp_ntz")
    result = recommend.als_holdout_rmse(ratings, 1, 10).first()
    assert result.n_test > 2000
    assert result.rmse < 0.5 * result.baseline_rmse
    assert result.train_rmse < 0.5 * result.baseline_rmse


def test_als_reports(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    movies = read_table(spark, small_dir, "movies")
    model = recommend.als_fit(ratings)
    known = [r.user_id for r in ratings.select("user_id").distinct().limit(2).collect()]
    recs = recommend.als_recommend(model, known + [10**9], movies).collect()
    assert {r.user_id for r in recs} == set(known)
    for user in known:
        mine = sorted((r.rank, r.score, r.movie_id) for r in recs if r.user_id == user)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert all(x[1] >= y[1] for x, y in zip(mine, mine[1:]))
        assert len({m[2] for m in mine}) == 10
    everyone = recommend.als_all_user_recommendations(ratings)
    per_user = everyone.groupBy("user_id").agg(F.count("*").alias("k"), F.max("rank").alias("top"))
    assert per_user.where((F.col("k") != 10) | (F.col("top") != 10)).count() == 0
    assert per_user.count() == ratings.where(F.col("rating").isNotNull()).select("user_id").distinct().count()


def test_ml_line_predictions_match_closed_form(spark, medium_dir):
    points = read_table(spark, medium_dir, "regression_points")
    train, test = splits.split_rows(points, "point_id")
    model = regression.linear_regression_model(train, ["feature"], max_iter=100)
    slope, intercept = regression.elastic_net_line(train)
    ml = {r.point_id: r.prediction for r in regression.predict_with_labels(model, test, ["feature"], "point_id").collect()}
    closed = {r.point_id: r.prediction for r in regression.linear_regression_predictions(points).collect()}
    assert ml.keys() == closed.keys()
    assert all(math.isclose(ml[k], closed[k], rel_tol=1e-6, abs_tol=1e-6) for k in ml)
    assert math.isclose(model.coefficients[0], slope, rel_tol=1e-6)


def test_model_comparison_beats_the_mean(spark, medium_dir):
    rows = {r.model: r for r in regression.house_price_model_comparison(read_table(spark, medium_dir, "house_sales")).collect()}
    assert set(rows) == {"linear", "tree"} and rows["linear"].n_test == rows["tree"].n_test
    assert all(r.rmse < r.baseline_rmse for r in rows.values())
    assert [r.best for r in sorted(rows.values(), key=lambda r: r.rmse)] == [True, False]


def test_saved_factors_are_those_of_the_model(spark, small_dir, work_dir):
    ratings = read_table(spark, small_dir, "ratings")
    factors = recommend.als_model_factors(spark, ratings, f"{work_dir}/model").collect()
    rated = ratings.where("rating is not null")
    assert {r.id for r in factors if r.kind == "user"} == {r.user_id for r in rated.collect()}
    assert {r.id for r in factors if r.kind == "movie"} == {r.movie_id for r in rated.collect()}
    vectors = {(r.kind, r.id): r.features for r in factors}
    for r in recommend.als_fit(ratings).transform(recommend.training_rows(ratings).limit(20)).collect():
        product = sum(a * b for a, b in zip(vectors["user", r.user], vectors["movie", r.item]))
        assert math.isclose(product, r.prediction, rel_tol=1e-3, abs_tol=1e-3)
