"""Shards on disk: nothing lost, even runs, and files that filters can skip."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sparkyard.llm.sharding import hilbert_index, write_shards


def test_neighbours_on_the_curve_touch():
    for dims, bits in ((1, 4), (2, 4), (3, 3), (4, 2)):
        cells = np.indices([1 << bits] * dims).reshape(dims, -1)
        index = hilbert_index(list(cells), bits)
        assert sorted(index) == list(range(1 << bits * dims))
        steps = np.abs(np.diff(cells[:, np.argsort(index)], axis=1)).sum(axis=0)
        assert (steps == 1).all()


def _check(docs, stored, shards):
    assert set(docs.columns) | {"shard", "slot"} == set(stored.columns)
    same = [c for c in docs.columns if c not in ("shard", "slot")]
    assert Counter(map(tuple, stored.select(same).collect())) == Counter(map(tuple, docs.select(same).collect()))
    slots = {}
    for r in stored.select("shard", "slot").collect():
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_odd_documents(odd_docs, work_dir):
    docs = odd_docs.withColumn("slot", F.lit("old")).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, "en"))
    _check(docs, write_shards(docs, f"{work_dir}/shards", shards=7, file_bytes=20_000), 7)


def test_no_documents(no_docs, work_dir):
    assert write_shards(no_docs, f"{work_dir}/shards").collect() == []


def test_filters_skip_most_files(spark, work_dir):
    pick = random.Random(9)
    # Two thirds of the rows have one source.
    rows = [(i, "text", pick.choice("abcd"), f"src{pick.choice([0, 0, 0, 0, pick.randrange(20)])}", pick.randrange(1000)) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    stored = write_shards(docs, f"{work_dir}/shards", shards=64)
    _check(docs, stored, 64)
    ranges = stored.groupBy("shard").agg(
        *[f(c).alias(f"{name}_{c}") for c in ("lang", "source", "n_chars") for name, f in (("min", F.min), ("max", F.max))]
    ).collect()
    for column, value in (("lang", "b"), ("n_chars", 700), ("source", "src7")):
        assert sum(r[f"min_{column}"] <= value <= r[f"max_{column}"] for r in ranges) < 40
