"""Readers keep odd input as data; the keyed merge obeys its laws; exports read back."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from sparkyard.operators import merge
from sparkyard.operators.lookup import attach_label
from sparkyard.plans import books, feed, purchases, similarity
from sparkyard.sources.adjacency import adjacency_edges
from sparkyard.sources.sinks import read_delimited, write_delimited
from sparkyard.sources.versions import commit_version, newest_version, publish, read_published, write_version_data
from tests.helpers import bag


def _write(path: str, data: bytes) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "wb") as handle:
        handle.write(data)
    return path


def _day(d: int) -> dt.datetime:
    return dt.datetime(2020, 1, d)


def _feed(spark):
    t = _day
    rows = [
        (1, 1, 3, t(1)), (1, 1, 4, t(2)), (1, 1, 2, t(2)), (1, 1, 5, t(1)),  # re-ratings, a tie on time
        (1, 2, 4, t(3)), (1, 2, 4, t(3)),  # sent twice
        (2, 1, None, t(5)), (2, 1, 1, None), (2, 1, 2, t(4)),  # unusable rows ignored
        (3, 9, 5, t(9)), (3, 9, 1, t(1)),  # a late row with an old time
    ]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at timestamp_ntz")


def test_current_ratings_merge_laws(spark, work_dir):
    ratings = _feed(spark)
    one_load = bag(feed.current_ratings(ratings).collect())
    assert one_load == bag([(1, 1, 4, dt.datetime(2020, 1, 2)), (1, 2, 4, dt.datetime(2020, 1, 3)),
                            (2, 1, 2, dt.datetime(2020, 1, 4)), (3, 9, 5, dt.datetime(2020, 1, 9))])
    rows = ratings.collect()
    table = f"{work_dir}/current"
    for part in (rows[7:], rows[:3], rows[3:7], rows[:3]):  # any split, one batch twice
        result = feed.upsert_current_ratings(spark, table, spark.createDataFrame(part, ratings.schema))
    assert bag(result.collect()) == one_load


def test_validation_partitions_every_row(spark, work_dir):
    ratings = spark.createDataFrame(
        [(1, 1, 5, dt.datetime(2020, 1, 1)), (1, 1, 5, dt.datetime(2020, 1, 1)), (1, 2, None, None),
         (1, 1, 9, None), (1, 1, 3, None), (1, 77, 3, dt.datetime(2020, 1, 1))],
        "user_id bigint, movie_id bigint, rating int, rated_at timestamp_ntz",
    )
    movies = spark.createDataFrame([(1, "A"), (2, "B")], "movie_id bigint, title string")
    out = feed.ratings_validate(spark, ratings, movies, f"{work_dir}/validated")
    reasons = sorted(str(r.reason) for r in out.collect())
    assert reasons == ["None", "None", "rating_missing", "rating_out_of_range", "time_missing", "unknown_movie"]
    clean = spark.read.parquet(f"{work_dir}/validated/clean")
    assert clean.count() == 2 and "reason" not in clean.columns


def test_export_refuses_existing_folder_and_reads_back(spark, work_dir):
    ratings = spark.createDataFrame(
        [(1, 1, 5), (1, 2, 3), (2, 1, 4), (2, 2, 4), (2, 3, 1)], "user_id bigint, movie_id bigint, rating int"
    )
    target = f"{work_dir}/export"
    back = similarity.export_movie_similarities(spark, ratings, target).collect()
    assert [(r.movie1, r.movie2) for r in back] == [(1, 2), (1, 3), (2, 3)]
    assert bag(back) == bag(similarity.movie_similarities(ratings).collect())
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        similarity.export_movie_similarities(spark, ratings, target)
    assert sorted(os.listdir(target)) == before


def test_delimited_doubles_round_trip(spark, work_dir):
    values = [(1, 0.1 + 0.2), (2, 1 / 3), (3, 1e-300), (4, -0.0)]
    df = spark.createDataFrame(values, "k bigint, x double")
    write_delimited(df, f"{work_dir}/d")
    back = sorted(tuple(r) for r in read_delimited(spark, f"{work_dir}/d", "k bigint, x double").collect())
    assert back == sorted(values)


def test_label_lookup_keeps_every_row(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,), (9,), (1,)], "movie_id bigint")
    dim = spark.createDataFrame([(1, "One"), (2, "Two"), (3, None)], "movie_id bigint, title string")
    found = bag(attach_label(facts, "movie_id", dim, "movie_id", "title").collect())
    assert found == bag([(1, "One"), (2, "Two"), (None, None), (9, None), (1, "One")])


def test_overlapping_merges_are_both_kept(spark, work_dir, monkeypatch):
    rows = _feed(spark).collect()
    table = f"{work_dir}/current"
    commit, late = merge.commit_version, []

    def commit_after_another_merge(*args):
        if not late:
            late.append(True)
            feed.upsert_current_ratings(spark, table, spark.createDataFrame(rows[5:], _feed(spark).schema))
        return commit(*args)

    monkeypatch.setattr(merge, "commit_version", commit_after_another_merge)
    result = feed.upsert_current_ratings(spark, table, spark.createDataFrame(rows[:5], _feed(spark).schema))
    assert bag(result.collect()) == bag(feed.current_ratings(_feed(spark)).collect())
    assert newest_version(spark, table)[0] == 2


def test_many_small_merges(spark, work_dir):
    table = f"{work_dir}/t"
    pick = random.Random(5)
    batches = [[(pick.randrange(500), pick.randrange(9), pick.randrange(5)) for _ in range(n)] for n in (1000, *[6] * 12)]
    kept, seen = {}, set()
    for batch in batches:
        rows = spark.createDataFrame(batch, "k bigint, at bigint, x bigint")
        merged = merge.merge_into(spark, table, rows, ["k"], ["at"], ["x"], max_parts=4)
        for k, *new in batch:
            kept[k] = max(kept.get(k, new), new)
        assert bag(merged.collect()) == bag((k, *v) for k, v in kept.items())
        parts = newest_version(spark, table)[1]
        assert len(parts) <= 4
        seen.add(parts[0])
    # The large first part was never written again.
    assert len(seen) == 1
    assert bag(merge.read_keyed(spark, table, ["k"], ["at"], ["x"]).collect()) == bag((k, *v) for k, v in kept.items())
    assert merge.read_keyed(spark, f"{work_dir}/none", ["k"], ["at"]) is None


def test_a_published_table_is_replaced(spark, work_dir):
    assert read_published(spark, f"{work_dir}/t") is None
    for n in (3, 1):
        publish(spark.range(n), f"{work_dir}/t")
        assert read_published(spark, f"{work_dir}/t").count() == n
    folder = write_version_data(spark.range(7), f"{work_dir}/t")
    assert not commit_version(spark, f"{work_dir}/t", 2, [folder])
    assert read_published(spark, f"{work_dir}/t").count() == 1


def test_look_up_reads_one_part_of_the_index(spark, work_dir):
    lines = [(1, 1, "Café, café!"), (1, 2, ""), (1, 3, "The cafe; the CAFÉ"), (2, 1, "the end")]
    books.write_word_index(spark.createDataFrame(lines, "book_id bigint, line_no int, value string"), f"{work_dir}/index")
    found = books.look_up_word(spark, f"{work_dir}/index", "CAFÉ")
    assert [tuple(r) for r in found.collect()] == [(1, 3, [1, 3])]
    assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().toString()


def test_merge_after_a_half_written_version(spark, work_dir):
    ratings = _feed(spark)
    table = f"{work_dir}/current"
    feed.upsert_current_ratings(spark, table, ratings.limit(3))
    os.makedirs(f"{table}/data-0/_temporary")  # what a merge leaves that died while writing
    result = feed.upsert_current_ratings(spark, table, ratings)
    assert bag(result.collect()) == bag(feed.current_ratings(ratings).collect())


def test_overlong_neighbour_ids_are_skipped(spark):
    lines = spark.createDataFrame([(1, "5 99999999999999999999 7"), (2, "6")], "line_no bigint, value string")
    assert bag(adjacency_edges(lines).collect()) == bag([(1, 5, 7), (2, 6, None)])


def test_spend_is_rounded_once(spark):
    orders = spark.createDataFrame([(1, 0.004), (1, 0.004)], "customer_id bigint, amount double")
    assert str(purchases.customer_spend_rounded(orders).first().total_spend) == "0.01"
