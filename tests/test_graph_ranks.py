"""Ranks against solving the equations directly; triangles against trying all triples."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from sparkyard.operators import common_neighbours, graph
from sparkyard.operators.common_neighbours import most_common_neighbours


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint")


def _solve(rows):
    ids = sorted({v for row in rows for v in row if v is not None})
    at = {v: i for i, v in enumerate(ids)}
    n, out = len(ids), Counter(s for s, d in rows if d is not None)
    move = np.zeros((n, n))
    for s, d in rows:
        if d is not None:
            move[at[d], at[s]] += 1 / out[s]
    for v in ids:
        if not out[v]:
            move[:, at[v]] = 1 / n
    ranks = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    return dict(zip(ids, ranks))


def test_pagerank_solves_its_equations(spark):
    pick = random.Random(11)
    # Hubs, dead ends, repeated links, self-links and a bare hero.
    rows = [(pick.randrange(80), pick.choice([1, 2, pick.randrange(100)])) for _ in range(400)] + [(7, 7), (500, None), (3, 1), (3, 1)]
    # A chain that only slowly hands its weight on.
    rows += [(1000 + i, 1001 + i) for i in range(30)] + [(1030, 1029)]
    want = _solve(rows)
    got = {r.hero_id: r.pagerank for r in graph.pagerank(_edges(spark, rows)).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[v] - want[v]) <= 0.001 * want[v] for v in want)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_without_links(spark):
    assert {r.hero_id: r.pagerank for r in graph.pagerank(_edges(spark, [(1, None), (2, None)])).collect()} == {1: 0.5, 2: 0.5}
    assert graph.pagerank(_edges(spark, [])).collect() == []


def test_triangles_match_all_triples(spark):
    pick = random.Random(12)
    rows = [(pick.randrange(40), pick.choice([0, 1, pick.randrange(40)])) for _ in range(300)] + [(99, None), (5, 5)]
    linked = {frozenset(r) for r in rows if r[1] is not None and r[0] != r[1]}
    ids = {v for r in rows for v in r if v is not None}
    neighbours = Counter(v for pair in linked for v in pair)
    triangles = Counter(v for t in combinations(sorted(ids), 3) if all(frozenset(p) in linked for p in combinations(t, 2)) for v in t)
    got = {r.hero_id: (r.neighbours, r.triangles) for r in graph.triangle_counts(_edges(spark, rows)).collect()}
    assert got == {v: (neighbours[v], triangles[v]) for v in ids}


@pytest.mark.parametrize("block_links", [1 << 20, 100, 30])
def test_most_common_neighbours_match_all_pairs(spark, block_links):
    # With small blocks, hubs have more links than a block may hold.
    pick = random.Random(13)
    rows = [(pick.randrange(90), pick.choice([0, 1, 2, pick.randrange(90)])) for _ in range(350)] + [(99, None), (5, 5), (200, 201)]
    near = defaultdict(set)
    for a, b in rows:
        if b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    want = set()
    for a in near:
        shared = sorted((-len(near[a] & near[b]), b) for b in near if b != a and b not in near[a] and near[a] & near[b])
        want |= {(a, rank, b, -n) for rank, (n, b) in enumerate(shared[:4], 1)}
    got = [tuple(r) for r in most_common_neighbours(_edges(spark, rows), k=4, block_links=block_links).collect()]
    assert len(got) == len(want) and set(got) == want
    assert most_common_neighbours(_edges(spark, [(1, None)])).collect() == []


def test_a_hub_makes_rows_in_proportion_to_its_links(spark, monkeypatch):
    made, rank = [], common_neighbours.top_k_per_group

    def watched(df, *args):
        made.append(df.count())
        return rank(df, *args)

    monkeypatch.setattr(common_neighbours, "top_k_per_group", watched)
    got = most_common_neighbours(_edges(spark, [(0, v) for v in range(1, 401)]), k=2, block_links=100).collect()
    assert {tuple(r) for r in got if r.hero_id > 2} == {(v, rank, rank, 1) for v in range(3, 401) for rank in (1, 2)}
    # All pairs of the hub's neighbours would be 159,600.
    assert made[0] < 400 * 8
