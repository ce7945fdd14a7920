"""Regression jobs: an elastic-net line and a regression tree.

The one-feature elastic-net line has a closed form in the label and feature
moments, so it is computed from one distributed aggregation (means, population
deviations and correlation, all mergeable) instead of an iterative solver.
It equals what ``pyspark.ml.regression.LinearRegression`` converges to with
standardisation and an intercept.  The tree uses
``pyspark.ml.regression.DecisionTreeRegressor``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.plans.splits import split_rows
from sparkyard.sources.tables import read_table

HOUSE_FEATURES = ["house_age", "distance_to_station", "convenience_stores"]
HOUSE_LABEL = "price_per_area"


def elastic_net_line(
    df: DataFrame, label: str = "label", feature: str = "feature", reg: float = 0.3, mix: float = 0.8
) -> tuple[float, float]:
    """``(slope, intercept)`` of the elastic-net least-squares line of ``label`` on ``feature``.

    With correlation ``r``, population deviations ``sx`` and ``sy``::

        slope = sign(r) * max(|r| - reg*mix/sy, 0) / (1 + reg*(1 - mix)/sy) * sy/sx
        intercept = mean(label) - slope * mean(feature)

    Rows with a NULL label or feature are left out.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(feature).isNotNull())
    m = rows.agg(
        F.avg(feature).alias("mx"),
        F.avg(label).alias("my"),
        F.stddev_pop(feature).alias("sx"),
        F.stddev_pop(label).alias("sy"),
        F.corr(feature, label).alias("r"),
    ).first()
    if m["sx"] is None or m["sx"] == 0 or m["sy"] == 0 or m["r"] is None:
        return 0.0, float(m["my"]) if m["my"] is not None else 0.0
    r, sx, sy = m["r"], m["sx"], m["sy"]
    shrunk = max(abs(r) - reg * mix / sy, 0.0) / (1.0 + reg * (1.0 - mix) / sy)
    slope = math.copysign(shrunk, r) * sy / sx
    return slope, m["my"] - slope * m["mx"]


def linear_regression_coefficients(points: DataFrame, reg: float = 0.3, mix: float = 0.8) -> DataFrame:
    """One row ``(slope, intercept)`` fitted on every point with label and feature."""
    slope, intercept = elastic_net_line(points, reg=reg, mix=mix)
    return points.sparkSession.createDataFrame([(slope, intercept)], "slope double, intercept double")


def linear_regression_predictions(points: DataFrame, seed: int = 42) -> DataFrame:
    """``(point_id, label, prediction)`` for held-out points, the line fitted on the rest."""
    train, test = split_rows(points, "point_id", seed)
    slope, intercept = elastic_net_line(train)
    usable = test.where(F.col("label").isNotNull() & F.col("feature").isNotNull())
    return usable.select(
        "point_id", "label", (F.lit(intercept) + F.lit(slope) * F.col("feature")).alias("prediction")
    )


def linear_regression_model(
    train: DataFrame,
    features: list[str],
    label: str = "label",
    max_iter: int = 10,
    reg: float = 0.3,
    mix: float = 0.8,
) -> LinearRegressionModel:
    """Fit ``pyspark.ml`` elastic-net least squares on any number of numeric columns.

    Rows with a NULL feature or label are left out.  Standardisation and an
    intercept are on, as in Spark's defaults.
    """
    usable = train.dropna(subset=features + [label])
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(usable)
    estimator = LinearRegression(
        featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg, elasticNetParam=mix
    )
    return estimator.fit(assembled)


def predict_with_labels(model, test: DataFrame, features: list[str], key: str, label: str = "label") -> DataFrame:
    """``(key, label, prediction)`` of a fitted model over held-out rows."""
    usable = test.dropna(subset=features + [label])
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(usable)
    return model.transform(assembled).select(key, F.col(label).alias("label"), "prediction")


def house_sales_features(sales: DataFrame) -> DataFrame:
    """``(sale_id, features, label)`` for sales with every feature and the label present; NaN is a value."""
    complete = sales.where(reduce(and_, [F.col(c).isNotNull() for c in [*HOUSE_FEATURES, HOUSE_LABEL]]))
    return complete.select(
        "sale_id",
        F.array(*[F.col(c).cast("double") for c in HOUSE_FEATURES]).alias("features"),
        F.col(HOUSE_LABEL).cast("double").alias("label"),
    )


def house_price_tree_predictions(sales: DataFrame, seed: int = 42, max_depth: int = 5, max_bins: int = 32) -> DataFrame:
    """``(sale_id, label, prediction)`` for held-out sales from a regression tree."""
    complete = sales.dropna(subset=HOUSE_FEATURES + [HOUSE_LABEL])
    assembled = VectorAssembler(inputCols=HOUSE_FEATURES, outputCol="features").transform(complete)
    labelled = assembled.select("sale_id", "features", F.col(HOUSE_LABEL).cast("double").alias("label"))
    train, test = split_rows(labelled, "sale_id", seed)
    tree = DecisionTreeRegressor(
        featuresCol="features", labelCol="label", maxDepth=max_depth, maxBins=max_bins,
        impurity="variance", seed=seed,
    )
    model = tree.fit(train)
    return model.transform(test).select("sale_id", "label", "prediction")


def house_price_model_comparison(sales: DataFrame, seed: int = 42) -> DataFrame:
    """``(model, n_test, rmse, baseline_rmse, best)`` of the linear model and the tree on the same held-out sales.

    The baseline predicts the mean training price.  ``best`` marks the smaller
    error, the linear model's if they are equal.
    """
    complete = sales.dropna(subset=HOUSE_FEATURES + [HOUSE_LABEL])
    train, test = split_rows(complete, "sale_id", seed)
    linear = linear_regression_model(train, HOUSE_FEATURES, HOUSE_LABEL)
    predicted = {
        "linear": predict_with_labels(linear, test, HOUSE_FEATURES, "sale_id", HOUSE_LABEL),
        "tree": house_price_tree_predictions(sales, seed),
    }
    mean = F.lit(train.agg(F.avg(HOUSE_LABEL)).first()[0])

    def rmse(prediction):
        return F.sqrt(F.avg((prediction - F.col("label")) ** 2))

    rows = [(name, *p.agg(F.count(F.lit(1)), rmse(F.col("prediction")), rmse(mean)).first()) for name, p in predicted.items()]
    best = min(rows, key=lambda row: math.inf if row[2] is None else row[2])[0]
    schema = "model string, n_test bigint, rmse double, baseline_rmse double, best boolean"
    return sales.sparkSession.createDataFrame([(*row, row[0] == best) for row in rows], schema)


LINEAR_REGRESSION_COEFFICIENTS_SQL = """
WITH m AS (SELECT AVG(feature) AS mx, AVG(label) AS my, STDDEV_POP(feature) AS sx, STDDEV_POP(label) AS sy,
                  CORR(feature, label) AS r
           FROM regression_points WHERE label IS NOT NULL AND feature IS NOT NULL),
s AS (SELECT *, SIGN(r) * GREATEST(ABS(r) - 0.3 * 0.8 / sy, 0) / (1 + 0.3 * (1 - 0.8) / sy) * sy / sx AS slope FROM m)
SELECT slope, my - slope * mx AS intercept FROM s
"""

HOUSE_SALES_FEATURES_SQL = """
SELECT sale_id, [CAST(house_age AS DOUBLE), CAST(distance_to_station AS DOUBLE),
                 CAST(convenience_stores AS DOUBLE)] AS features, CAST(price_per_area AS DOUBLE) AS label
FROM house_sales
WHERE house_age IS NOT NULL AND distance_to_station IS NOT NULL AND convenience_stores IS NOT NULL
  AND price_per_area IS NOT NULL
"""


def linear_regression_coefficients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_regression_coefficients(read_table(spark, data_dir, "regression_points"))


def linear_regression_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_regression_predictions(read_table(spark, data_dir, "regression_points"))


def house_sales_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_sales_features(read_table(spark, data_dir, "house_sales"))


def house_price_tree_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_price_tree_predictions(read_table(spark, data_dir, "house_sales"))


def house_price_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_price_model_comparison(read_table(spark, data_dir, "house_sales"))
