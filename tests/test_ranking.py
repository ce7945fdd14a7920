"""Distributed row numbering agrees with a brute-force numbering."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkyard.operators.ranking import number_rows, number_rows_within, top_k


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    # A hot group holding about a third of the rows, many small ones, NULL keys.
    return [
        (1 if rng.random() < 0.33 else rng.randrange(2, 40), rng.randrange(1000), rng.choice([None, 1, 2, 3]))
        for _ in range(n)
    ]


@pytest.mark.parametrize("seed,n,parts", [(1, 500, 3), (2, 2000, 11), (3, 50, 1)])
def test_global_numbering(spark, seed, n, parts):
    rows = _rows(seed, n)
    df = spark.createDataFrame(rows, "g int, t int, v int").repartition(parts).where(F.col("t") % 7 != 0)
    kept = [r for r in rows if r[1] % 7 != 0]
    order = [F.col("t").asc(), F.col("g").asc(), F.col("v").asc_nulls_last()]
    got = sorted((r.position, r.t, r.g, r.v) for r in number_rows(df, order, total_col="n").collect())
    key = sorted(kept, key=lambda r: (r[1], r[0], r[2] is None, r[2] or 0))
    assert [p for p, *_ in got] == list(range(1, len(kept) + 1))
    assert [(t, g, v) for _, t, g, v in got] == [(t, g, v) for g, t, v in key]


@pytest.mark.parametrize("seed,n", [(4, 800), (5, 3000)])
def test_numbering_within_groups(spark, seed, n):
    rows = _rows(seed, n)
    df = spark.createDataFrame(rows, "g int, t int, v int").repartition(5)
    order = [F.col("t").asc(), F.col("v").asc_nulls_last()]
    got = sorted((r.g, r.position, r.t, r.v) for r in number_rows_within(df, ["g"], order).collect())
    expected = []
    for g in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2] is None, r[2] or 0))
        expected += [(g, i + 1, t, v) for i, (_, t, v) in enumerate(mine)]
    assert got == expected


def test_top_k_numbers_the_best_rows(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(50)], "id int, score int").repartition(6)
    best = top_k(df, [F.col("score").desc(), F.col("id").asc()], 5).collect()
    assert [(r["rank"], r.id) for r in best] == [(1, 3), (2, 7), (3, 11), (4, 15), (5, 19)]


def test_numbering_without_exchange_reuse(spark):
    rows = _rows(9, 1500)
    df = spark.createDataFrame(rows, "g int, t int, v int").repartition(6)
    order = [F.col("t").asc(), F.col("v").asc_nulls_last()]
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = sorted((r.g, r.position, r.t, r.v) for r in number_rows_within(df, ["g"], order).collect())
        total = [r.position for r in number_rows(df, [F.col("g"), *order]).collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    expected = []
    for g in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2] is None, r[2] or 0))
        expected += [(g, i + 1, t, v) for i, (_, t, v) in enumerate(mine)]
    assert got == expected
    assert sorted(total) == list(range(1, len(rows) + 1))


def test_positions_with_a_column_outside_the_order(spark):
    n = 120_000
    rows = spark.range(n).select(
        (F.col("id") % 50).alias("g"), F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), (F.col("id") % 40).cast("int")).alias("note")
    )
    numbered = number_rows(rows, [F.col("k")])
    assert numbered.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()[:] == (n, 1, n)
    within = number_rows_within(rows, ["g"], [F.col("k")])
    w = Window.partitionBy("g").orderBy("k")
    assert within.withColumn("want", F.row_number().over(w)).where("want <> position").count() == 0
