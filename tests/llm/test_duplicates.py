"""Exact and near duplicates against comparing everything with everything."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sparkyard.llm.exact_dedup import drop_duplicates, exact_duplicates
from sparkyard.llm.hot_keys import join_groups
from sparkyard.llm.simhash import fingerprint_links, keep_representatives, near_duplicates


def _bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_duplicates(odd_docs):
    rows = odd_docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[_bare(r.text)].append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    found = Counter((r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(odd_docs).collect())
    assert found == Counter((r.doc_id, min(groups[_bare(r.text)])[2], len(groups[_bare(r.text)])) for r in rows)
    kept = drop_duplicates(odd_docs, exact_duplicates(odd_docs))
    assert kept.columns == odd_docs.columns
    assert Counter(_bare(r.text) for r in kept.collect()) == Counter(groups.keys())


def test_a_weak_digest_drops_nothing(odd_docs):
    with pytest.raises(ValueError, match="share a digest"):
        exact_duplicates(odd_docs, digest=lambda text: F.substring(F.sha2(text, 256), 1, 1))


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values, distance):
    """The smallest member of each value's component."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates(odd_docs):
    rows = [(r.doc_id, _fingerprint(r.text)) for r in odd_docs.collect()]
    root = _components({f for _, f in rows}, 4)
    least = defaultdict(list)
    for i, f in rows:
        least[root[f]] += [] if i is None else [i]
    found = near_duplicates(odd_docs)
    got = Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found.collect())
    assert got == Counter((i, f, min(least[root[f]])) for i, f in rows)
    kept = {r.doc_id for r in keep_representatives(odd_docs, found).collect()}
    assert kept == {r[2] for r in got}


def test_one_row_of_each_component_stays(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(200)) for word in ("a", "b", "c"))
    # Near copies with and without an id, different texts with one id, a row sent twice, and near copies without ids.
    rows = [(1, one), (None, f"{one} end"), (None, two), (None, f"{two} end"), (1, three), (2, f"{three} end"), (1, three), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates(docs)
    kept = sorted((r.text[:2], r.doc_id) for r in keep_representatives(docs, found).collect())
    assert kept == [("a0", 1), ("al", None), ("b0", None), ("c0", 1)]


def test_links_join_a_crowded_segment(spark):
    # Chains of values that share most bits, so that many meet in one table entry.
    values = sorted({(i * 0x9E3779B1 % 4096) << 50 | 7 for i in range(600)} | {1 << 40, 3 << 40, 0xFFF})
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    pairs = [(r.src, r.dst) for r in links.collect()]
    root = {v: v for v in values}
    for _ in values:
        before = dict(root)
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    assert root == _components(values, 4)


def test_large_groups_are_joined_in_place(spark):
    rows = spark.range(1000).selectExpr("if(id < 400, 0, id % 97) as k", "id")
    groups = rows.groupBy("k").count().withColumnRenamed("count", "n")
    for most in (3, 50, 1000):
        joined = join_groups(rows, groups, "k", "n", 1000, most)
        assert Counter(map(tuple, joined.select("id", "k", "n").collect())) == Counter(map(tuple, rows.join(groups, "k").select("id", "k", "n").collect()))


def test_no_documents(no_docs):
    assert exact_duplicates(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0
