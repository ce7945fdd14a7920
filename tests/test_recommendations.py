"""Recommendations for everyone, their tables, cross-validation and hit rates."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sparkyard.plans import feed, raters, recommend
from sparkyard.sources.tables import read_table
from sparkyard.sources.versions import read_published
from tests.helpers import bag


def _planted(spark, users=120, items=60):
    """Made-up ratings that a model of two factors explains; user 1 has rated almost everything."""
    pick = random.Random(7)
    taste = {u: (pick.choice((-1, 1)), pick.choice((-1, 1))) for u in range(1, users + 1)}
    kind = {i: (pick.choice((-1, 1)), pick.choice((-1, 1))) for i in range(1, items + 1)}
    rows = [
        (u, i, 3 + taste[u][0] * kind[i][0] + taste[u][1] * kind[i][1], dt.datetime(2020, 1, 1) + dt.timedelta(minutes=pick.randrange(10**6)))
        for u in taste for i in kind if pick.random() < 0.5 or u == 1 and i > 3
    ]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at timestamp_ntz")
    return ratings, spark.createDataFrame([(i, f"Movie {i}") for i in kind], "movie_id bigint, title string")


def test_refresh_lists_the_best_unseen_movies(spark, work_dir):
    ratings, movies = _planted(spark)
    bad = spark.createDataFrame([(1, 1, None, None), (1, 999, 4, dt.datetime(2020, 1, 1))], ratings.schema)
    found = recommend.movie_recommendation_refresh(spark, ratings.unionByName(bad), movies, work_dir).collect()
    assert {r.reason: r.user_id for r in read_published(spark, f"{work_dir}/quarantine").collect()} == {"rating_missing": 1, "unknown_movie": 1}
    current = read_published(spark, f"{work_dir}/current_ratings")
    seen, lists = defaultdict(set), defaultdict(list)
    for r in current.collect():
        seen[r.user_id].add(r.movie_id)
    for r in sorted(found, key=lambda r: (r.user_id, r.rank)):
        lists[r.user_id].append(r)
    model = recommend.als_fit(current)
    pairs = spark.createDataFrame([(u, i) for u in seen for i in range(1, 61) if i not in seen[u]], "user int, item int")
    scores = defaultdict(list)
    for r in model.transform(pairs).collect():
        scores[r.user].append(r.prediction)
    for user, movies_seen in seen.items():
        rows = lists[user]
        assert [r.rank for r in rows] == list(range(1, min(10, 60 - len(movies_seen)) + 1))
        assert not movies_seen & {r.movie_id for r in rows}
        best = sorted(scores[user], reverse=True)[: len(rows)]
        assert all(abs(r.score - s) < 1e-3 for r, s in zip(rows, best))


def test_refresh_replaces_what_was_published(spark, work_dir):
    ratings, movies = _planted(spark, 20, 30)
    recommend.movie_recommendation_refresh(spark, ratings.where("user_id < 9"), movies, work_dir)
    again = recommend.movie_recommendation_refresh(spark, ratings.unionByName(ratings), movies, work_dir)
    assert bag(read_published(spark, f"{work_dir}/recommendations").collect()) == bag(again.collect())
    assert again.select("user_id").distinct().count() == 20
    assert read_published(spark, f"{work_dir}/current_ratings").count() == ratings.count()
    assert recommend.movie_recommendation_refresh(spark, ratings.limit(0), movies, f"{work_dir}/none").count() == 0


def test_users_factors_go_to_few_blocks_of_movies(spark):
    ratings, _ = _planted(spark)
    model, many = recommend.als_fit(ratings), recommend.als_fit(ratings, movie_blocks=10)
    assert model.itemFactors.rdd.getNumPartitions() <= 3
    pairs = recommend.training_rows(ratings)
    expected = {(r.user, r.item): r.prediction for r in many.transform(pairs).collect()}
    found = {(r.user, r.item): r.prediction for r in model.transform(pairs).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[pair] - expected[pair]) < 1e-3 for pair in expected)


def test_cross_validation_picks_a_useful_strength(spark, medium_dir):
    rows = recommend.als_cross_validation(read_table(spark, medium_dir, "ratings"), strengths=(0.01, 0.3)).collect()
    assert {(r.reg, r.fold) for r in rows} == {(reg, fold) for reg in (0.01, 0.3) for fold in range(1, 6)}
    best = [r for r in rows if r.best]
    assert len({r.reg for r in best}) == 1 and len(best) == 5
    assert sum(r.rmse for r in best) < sum(r.baseline_rmse for r in best)
    assert sum(r.rmse for r in best) <= min(sum(r.rmse for r in rows if r.reg == reg) for reg in (0.01, 0.3))
    total = read_table(spark, medium_dir, "ratings").where("rating is not null").count()
    assert sum(r.n_test + r.n_cold for r in best) == total


def test_hit_rate_baseline_matches_popularity_lists(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    by_user = defaultdict(list)
    for r in feed.current_ratings(ratings).collect():
        by_user[r.user_id].append((r.rated_at, r.movie_id))
    held = {u: max(rows)[1] for u, rows in by_user.items() if len(rows) > 1}
    train = {u: {m for _, m in rows if m != held.get(u)} for u, rows in by_user.items()}
    popular = [m for m, _ in sorted(Counter(m for movies in train.values() for m in movies).items(), key=lambda x: (-x[1], x[0]))]
    hits = sum(movie in [m for m in popular if m not in train[u]][:10] for u, movie in held.items())
    got = recommend.recommendation_hit_rate(ratings.unionByName(ratings)).first()
    assert (got.n_users, got.baseline_hits) == (len(held), hits)
    assert 0 <= got.hits <= got.n_users and got.hit_rate == got.hits / got.n_users


def test_segments_are_tighter_than_all_raters(spark, medium_dir, work_dir):
    ratings, movies = read_table(spark, medium_dir, "ratings"), read_table(spark, medium_dir, "movies")
    found = {r.user_id: r.segment for r in raters.rater_segments(ratings, movies, work_dir).collect()}
    pairs = ratings.where("rating is not null").join(movies, "movie_id").select("user_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("g"))
    counts = defaultdict(Counter)
    for r in pairs.collect():
        counts[r.user_id][r.g] += 1
    assert counts.keys() == found.keys()
    profiles = {u: {g: n / c.total() for g, n in c.items()} for u, c in counts.items()}

    def spread(users):
        mean = Counter()
        for u in users:
            mean.update(profiles[u])
        return sum((profiles[u].get(g, 0) - total / len(users)) ** 2 for u in users for g, total in mean.items())

    within = sum(spread([u for u in found if found[u] == s]) for s in set(found.values()))
    assert within <= 0.9 * spread(list(found))
    table = read_published(spark, f"{work_dir}/segments").collect()
    assert {r.segment: r.raters for r in table} == Counter(found.values())
    assert all(abs(sum(r.mean_profile.values()) - 1) < 1e-9 for r in table)
