"""Small hand-built inputs with known answers, odd rows included."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from sparkyard.operators import graph
from sparkyard.plans import books, heroes, purchases, similarity, splits, weather
from sparkyard.sources.adjacency import adjacency_edges


def test_station_min_max_exact_and_contains(spark):
    obs = spark.createDataFrame(
        [
            ("S1", 20200101, "TMIN", -100.0),
            ("S1", 20200102, "TMIN", 25.0),
            ("S1", 20200103, "TMIN_EST", -200.0),
            ("S1", 20200104, "TMAX", 300.0),
            ("S1", 20200105, "tmin", -500.0),
            ("S1", 20200106, "TMIN", -9999.0),
            ("S1", 20200107, "TMIN", None),
            ("S2", 20200101, "TMIN ", -300.0),
        ],
        "station_id string, obs_date int, measure string, value float",
    )
    exact = {r.station_id: r.min_temp_f for r in weather.station_min_temp(obs).collect()}
    assert exact == {"S1": 14.0}
    contains = {r.station_id: r.min_temp_f for r in weather.station_min_temp(obs, match="contains").collect()}
    assert contains == {"S1": -4.0, "S2": -22.0}
    assert [tuple(r) for r in weather.station_max_temp(obs).collect()] == [("S1", 86.0)]
    assert weather.station_min_temp_lines(obs).collect()[0].line == "S1\t14.00F"


def test_station_lines_negative_and_order(spark):
    obs = spark.createDataFrame(
        [("B", 1, "TMIN", -200.0), ("A", 1, "TMIN", -200.0), ("C", 1, "TMIN", 0.0)],
        "station_id string, obs_date int, measure string, value float",
    )
    rows = weather.station_min_temp_lines(obs).collect()
    assert [r.line for r in rows] == ["A\t-4.00F", "B\t-4.00F", "C\t32.00F"]


def test_word_tokenisers(spark):
    lines = spark.createDataFrame([("Señor, the END.",), ("the end",), ("",), ("   ",)], "value string")
    raw = {(r.token, r.word): r.n for r in books.word_count_raw(lines).collect()}
    assert raw == {("Señor,", "Seor,"): 1, ("the", "the"): 2, ("END.", "END."): 1, ("end", "end"): 1}
    uni = [(r.word, r.n) for r in books.word_count_unicode(lines).collect()]
    assert uni == [("señor", 1), ("end", 2), ("the", 2)]
    asc = [(r.word, r.n) for r in books.word_count_ascii(lines).collect()]
    assert asc == [("or", 1), ("se", 1), ("end", 2), ("the", 2)]


def test_raw_tokens_keep_rows_that_share_an_ascii_form(spark):
    lines = spark.createDataFrame([("Café café Caf é",)], "value string")
    rows = sorted((r.token, r.word, r.n) for r in books.word_count_raw(lines).collect())
    # Tab and U+00A0 are white space; 'é' alone becomes empty in ASCII and is omitted.
    assert rows == [("Caf", "Caf", 1), ("Café", "Caf", 1), ("café", "caf", 1)]


def test_words_per_book_top_word_ties_and_empty_book(spark):
    lines = spark.createDataFrame(
        [(1, 1, "b a"), (1, 2, "a b"), (1, 3, ""), (2, 1, "  "), (2, 2, "...")],
        "book_id bigint, line_no int, value string",
    )
    rows = {r.book_id: tuple(r)[1:] for r in books.words_per_book(lines).collect()}
    assert rows == {1: (3, 4, 2, "a"), 2: (2, 0, 0, None)}


def test_cosine_worked_case(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 5), (1, 2, 3), (2, 1, 4), (2, 2, 4), (2, 3, 1), (3, 1, 1)],
        "user_id bigint, movie_id bigint, rating int",
    )
    pairs = {(r.movie1, r.movie2): (r.score, r.num_pairs) for r in similarity.movie_similarities(ratings).collect()}
    assert pairs[(1, 2)][1] == 2
    assert math.isclose(pairs[(1, 2)][0], 31 / (math.sqrt(41) * 5), rel_tol=1e-12)
    assert pairs[(1, 3)] == (1.0, 1) and pairs[(2, 3)] == (1.0, 1)
    movies = spark.createDataFrame([(2, "Two (1990)")], "movie_id bigint, title string")
    best = similarity.similar_movies(ratings, movies, 1, min_score=0.9, min_pairs=1).collect()
    assert [(r.rank, r.similar_id, r.title) for r in best] == [(1, 2, "Two (1990)")]


def test_cosine_counts_repeated_rows_and_zero_denominator(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 2), (1, 1, 2), (1, 2, 3), (2, 5, 0), (2, 6, 0), (3, 7, None), (3, 8, 4)],
        "user_id bigint, movie_id bigint, rating int",
    )
    pairs = {(r.movie1, r.movie2): (r.score, r.num_pairs) for r in similarity.movie_similarities(ratings).collect()}
    assert pairs[(1, 2)] == (pytest.approx(1.0), 2)
    assert pairs[(5, 6)] == (0.0, 1)
    assert (7, 8) not in pairs


def test_all_movies_top_similar_matches_single_movie_answers(spark):
    rows = [(u, m, (u * m) % 5 + 1) for u in range(1, 30) for m in range(1, 8) if (u + m) % 3]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    movies = spark.createDataFrame([(m, f"M{m}") for m in range(1, 8)], "movie_id bigint, title string")
    all_top = similarity.all_movies_top_similar(ratings, min_score=0.5, min_pairs=3, k=3).collect()
    assert all_top
    for movie in range(1, 8):
        single = [(r.similar_id, r.rank) for r in similarity.similar_movies(ratings, movies, movie, 0.5, 3, 3).collect()]
        assert sorted(single) == sorted((r.similar_id, r.rank) for r in all_top if r.movie_id == movie), movie


EDGE_LINES = [(1, "1 2 3"), (2, "2 1 4"), (3, "3 1 4"), (4, "3 4"), (5, "4 2 3 5"), (6, "5 4"), (7, "6"),
              (8, "# end"), (9, ""), (10, "7\t\t8  x 9 "), (11, "   ")]


def test_adjacency_edges_and_degrees(spark):
    lines = spark.createDataFrame(EDGE_LINES, "line_no bigint, value string")
    edges = adjacency_edges(lines)
    assert edges.where(F.col("line_no") == 10).select("dst").orderBy("dst").collect() == [(8,), (9,)]
    degrees = {r.hero_id: r.degree for r in heroes.hero_degrees(lines).collect()}
    assert degrees == {1: 2, 2: 2, 3: 3, 4: 3, 5: 1, 6: 0, 7: 2}
    assert sum(degrees.values()) == edges.where(F.col("dst").isNotNull()).count()
    names = spark.createDataFrame([(3, "THREE "), (5, None)], "hero_id bigint, name string")
    top = heroes.most_connected_hero(lines, names).collect()
    assert [tuple(r) for r in top] == [(3, "THREE ", 3)]
    assert [tuple(r) for r in heroes.heroes_with_degree(lines, names, 1).collect()] == [(5, None)]


def test_bfs_and_degrees_of_separation(spark):
    lines = spark.createDataFrame(EDGE_LINES, "line_no bigint, value string")
    edges = adjacency_edges(lines)
    dist = {r.hero_id: r.distance for r in graph.bfs_distances(spark, edges, 1, 10).collect()}
    assert dist == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    sep = graph.degrees_of_separation
    assert (sep(spark, edges, 1, 4).distance, sep(spark, edges, 1, 4).hits) == (2, 3)
    assert (sep(spark, edges, 1, 5).distance, sep(spark, edges, 1, 5).hits) == (3, 1)
    assert (sep(spark, edges, 1, 6).distance, sep(spark, edges, 1, 6).hits) == (None, 0)
    assert (sep(spark, edges, 1, 1).distance, sep(spark, edges, 1, 1).hits) == (0, 0)
    limited = {r.hero_id for r in graph.bfs_distances(spark, edges, 1, 1).collect()}
    assert limited == {1, 2, 3}
    lonely = [tuple(r) for r in graph.bfs_distances(spark, edges, 99, 10).collect()]
    assert lonely == [(99, 0)]


def test_components_ignore_direction(spark):
    lines = spark.createDataFrame(EDGE_LINES + [(12, "20 21"), (13, "22 21"), (14, "30")],
                                  "line_no bigint, value string")
    comps = {r.hero_id: r.component_id for r in heroes.hero_components(lines).collect()}
    assert {comps[v] for v in (1, 2, 3, 4, 5)} == {1}
    assert comps[6] == 6 and comps[30] == 30
    assert comps[7] == comps[8] == comps[9] == 7
    assert comps[20] == comps[21] == comps[22] == 20


def test_components_on_a_long_chain(spark):
    n = 60
    lines = spark.createDataFrame([(i, f"{i + 1} {i}") for i in range(1, n)], "line_no bigint, value string")
    comps = {r.component_id for r in heroes.hero_components(lines).collect()}
    assert comps == {1}


def test_holdout_per_user_positions_and_cap(spark):
    t = [dt.datetime(2020, 1, d) for d in range(1, 7)]
    rows = [("a", 1, 1, t[0]), ("b", 2, 1, t[1]), ("a", 3, 1, t[2]), ("a", 4, 1, t[3]), ("b", 5, 1, t[4]), ("a", 6, 1, t[5])]
    df = spark.createDataFrame(
        [(1 if u == "a" else 2, m, r, ts) for u, m, r, ts in rows],
        "user_id bigint, movie_id bigint, rating int, rated_at timestamp_ntz",
    )
    out = {(r.user_id, r.movie_id): (r.position, r.split) for r in splits.holdout_per_user(df, 2, 3).collect()}
    assert out[(1, 3)] == (2, "test") and out[(1, 4)] == (3, "test") and out[(2, 5)] == (2, "test")
    assert out[(1, 1)] == (1, "train") and out[(1, 6)] == (4, "train")
    capped = {(r.user_id, r.movie_id): r.split for r in splits.holdout_per_user(df, 2, 3, max_test=2).collect()}
    assert sorted(k for k, v in capped.items() if v == "test") == [(1, 3), (1, 4)]


def test_holdout_puts_missing_times_last(spark):
    df = spark.createDataFrame(
        [(1, 1, 3, None), (1, 2, None, dt.datetime(2020, 1, 2)), (1, 3, 4, dt.datetime(2020, 1, 1))],
        "user_id bigint, movie_id bigint, rating int, rated_at timestamp_ntz",
    )
    pos = {r.movie_id: r.position for r in splits.holdout_per_user(df).collect()}
    assert pos == {3: 1, 2: 2, 1: 3}


@pytest.mark.parametrize("n", [7, 10, 3, 1])
def test_kfold_blocks(spark, n):
    df = spark.createDataFrame(
        [(i, i, 1, dt.datetime(2020, 1, 1) + dt.timedelta(hours=i)) for i in range(n)],
        "user_id bigint, movie_id bigint, rating int, rated_at timestamp_ntz",
    ).repartition(4)
    folds = [r.fold for r in splits.kfold_split(df, 3).orderBy("rated_at").collect()]
    q, r = divmod(n, 3)
    expected = [f + 1 for f in range(3) for _ in range(q + 1 if f < r else q)]
    assert folds == expected


def test_customer_spend_is_exact_and_ordered(spark):
    purchases_df = spark.createDataFrame(
        [(1, 1, 0.1), (1, 2, 0.2), (2, 1, -5.0), (2, 1, 5.0), (3, 1, None), (4, 1, 1000.005)],
        "customer_id bigint, item_id bigint, amount double",
    )
    rows = [(r.customer_id, str(r.total_spend)) for r in purchases.customer_spend(purchases_df).collect()]
    assert rows == [(4, "1000.01"), (1, "0.30"), (2, "0.00"), (3, "None")]
    summary = {r.customer_id: tuple(r)[1:] for r in purchases.customer_order_summary(purchases_df).collect()}
    assert summary[2][:2] == (2, 1) and str(summary[2][2]) == "5.00" and str(summary[2][3]) == "0.00"
    assert str(summary[3][2]) == "0.00" and summary[3][3] is None


def test_word_counts_can_keep_empty_pieces(spark):
    lines = spark.createDataFrame([("Señor, the END.",), ("the end",), ("",)], "value string")
    uni = {(r.word, r.n) for r in books.word_count_unicode(lines, keep_empty=True).collect()}
    assert uni == {("señor", 1), ("the", 2), ("end", 2), ("", 2)}
    asc = {(r.word, r.n) for r in books.word_count_ascii(lines, keep_empty=True).collect()}
    assert asc == {("se", 1), ("or", 1), ("the", 2), ("end", 2), ("", 2)}


def _page_flow_brute_force(lines, gap):
    """Steps from each page to the next within a visit, from ``(host, seconds, file, line, endpoint)``."""
    steps = collections.Counter()
    for (host, at, _, _, page), (next_host, next_at, _, _, next_page) in itertools.pairwise(sorted(lines)):
        if host == next_host and next_at - at <= gap:
            steps[page.split("?")[0], next_page.split("?")[0]] += 1
    leaving = collections.Counter()
    for (page, _), n in steps.items():
        leaving[page] += n
    return {(*pages, n, n / leaving[pages[0]]) for pages, n in steps.items()}
