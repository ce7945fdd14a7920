"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sparkyard.functions.text import unicode_words
from sparkyard.operators.sketches import heavy_hitters
from sparkyard.plans import books, ratings
from sparkyard.sources.tables import read_table


def test_approx_distinct_raters_within_five_percent(spark, medium_dir):
    r = read_table(spark, medium_dir, "ratings")
    exact = {row.movie_id: row.n for row in r.groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {row.movie_id: row.approx_raters for row in ratings.approx_distinct_raters(r).collect()}
    assert approx.keys() == exact.keys()
    for movie, n in exact.items():
        assert abs(approx[movie] - n) <= 0.05 * n, movie


def test_approx_rating_quantiles_rank_error(spark, medium_dir):
    r = read_table(spark, medium_dir, "ratings")
    values: dict[int, list[int]] = {}
    for row in r.where(F.col("rating").isNotNull()).select("movie_id", "rating").collect():
        values.setdefault(row.movie_id, []).append(row.rating)
    out = ratings.approx_rating_quantiles(r).collect()
    assert len(out) == len(values)
    for row in out:
        xs = sorted(values[row.movie_id])
        n = len(xs)
        assert row.n == n
        for p, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (row.movie_id, p)


def _check_heavy_hitters(counts: Counter, reported: dict, share: float, tolerance: float):
    total = sum(counts.values())
    for key, n in counts.items():
        if n >= share * total:
            assert key in reported, key
    for key, est in reported.items():
        assert counts[key] >= share * total / 2, key
        assert abs(est - counts[key]) <= tolerance * total, key


def test_approx_top_words_guarantees(spark, medium_dir):
    lines = read_table(spark, medium_dir, "book_lines")
    words = lines.select(F.explode(unicode_words(F.col("value"))).alias("w"))
    counts = Counter({row.w: row.n for row in words.groupBy("w").agg(F.count("*").alias("n")).collect()})
    reported = {row.word: row.est_n for row in books.approx_top_words(lines).collect()}
    assert reported
    _check_heavy_hitters(counts, reported, 0.001, 0.0001)


def test_small_groups_are_counted_exactly(spark):
    # 3000 groups of 13 distinct ids: a register-only sketch would misjudge some of them.
    rows = [(g, g * 1000 + i) for g in range(3000) for i in range(13)]
    df = spark.createDataFrame(rows, "movie_id bigint, user_id bigint")
    counts = {r.movie_id: r.approx_raters for r in ratings.approx_distinct_raters(df).collect()}
    assert set(counts.values()) == {13.0}


def test_a_share_too_small_for_the_sketch_is_refused(spark):
    words = spark.createDataFrame([("a",)], "word string")
    with pytest.raises(ValueError, match="share must be at least"):
        heavy_hitters(words, "word", 1e-6, "word", "n")
