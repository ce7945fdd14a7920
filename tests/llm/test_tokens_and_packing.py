"""Encoding against the tokenizers library; packing by rebuilding every document."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkyard.llm.encoding import encode_documents, encoding_digests
from sparkyard.llm.matrices import packed_matrices
from sparkyard.llm.packing import pack_documents, plan_packing, reduce_by_dominance
from sparkyard.llm.placement import best_fit_decreasing, place

SPECIAL = ["<|endoftext|> hi<|startoftext|>x", "<|ENDOFTEXT|> I'LL", "ΣΑΣ ΟΔΟΣ", "é́ i̇İ", "x y\x1cz", "漢字 🎉"]


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def test_encoding_equals_the_library(spark, odd_docs, library, tokenizer_path):
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(SPECIAL)], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(extra)
    want = Counter()
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want[row.doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    got = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in encode_documents(docs, tokenizer_path).collect())
    assert got == want


def test_no_documents(no_docs, tokenizer_path):
    assert encoding_digests(no_docs, tokenizer_path).count() == 0
    assert pack_documents(no_docs, tokenizer_path).count() == 0
    assert packed_matrices(no_docs, tokenizer_path).count() == 0


def test_packing_is_gapless_and_whole(odd_docs, library, tokenizer_path):
    capacity = 256
    rows = pack_documents(odd_docs, tokenizer_path, capacity).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    want = Counter()
    for row in odd_docs.collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at : at + capacity]
            want[row.doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want


@pytest.mark.parametrize("capacity", [4096, 32_768, 65_536])
def test_places_at_large_capacities(spark, capacity):
    pick = np.random.default_rng(capacity)
    lengths = [capacity, capacity - 1, *pick.integers(1, capacity, size=300).tolist(), *[7] * 50]
    ranked, seen = [], Counter()
    for length in lengths:
        ranked.append((length, seen[length]))
        seen[length] += 1
    pieces = spark.createDataFrame(ranked, "length bigint, rank bigint")
    for plan in (best_fit_decreasing(seen, capacity), plan_packing(seen, capacity)):
        sequences = defaultdict(list)
        for r in place(pieces, plan).collect():
            sequences[r.sequence_id].append((r.offset, r.length))
        for places in sequences.values():
            ends = [offset + length for offset, length in sorted(places)]
            assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_matrices_hold_every_token(odd_docs, library, tokenizer_path):
    found = defaultdict(list)
    for m in packed_matrices(odd_docs, tokenizer_path, capacity=256, rows_per_matrix=4).collect():
        ids, positions = np.frombuffer(m.ids, "<u2"), np.frombuffer(m.position_ids, "<u2")
        assert len(ids) == m.n_sequences * 256 == m.cu_seqlens[-1]
        for a, b, owner, start in zip(m.cu_seqlens, m.cu_seqlens[1:], m.doc_ids, m.starts):
            assert positions[a:b].tolist() == list(range(b - a))
            if start is None:
                assert not ids[a:b].any()
            else:
                found[owner].append((start, ids[a:b].tolist()))
    for row in odd_docs.where("doc_id is not null and doc_id <> 3").collect():
        whole = [i for _, part in sorted(found[row.doc_id]) for i in part]
        assert whole == [*library.encode(row.text or "", add_special_tokens=False).ids, 1]


def _fewest(lengths, capacity):
    """Fewest sequences by trying every order with next-fit."""
    best = len(lengths)
    for order in set(permutations(lengths)):
        used, free = 0, 0
        for length in order:
            if length > free:
                used, free = used + 1, capacity
            free -= length
        best = min(best, used)
    return best


@pytest.mark.parametrize("seed", range(12))
def test_dominating_sets_keep_the_optimum(seed):
    pick = np.random.default_rng(seed)
    lengths = pick.integers(1, 11, size=7).tolist()
    fixed, rest = reduce_by_dominance(Counter(lengths), 10)
    left = [length for length, n in rest.items() for _ in range(n)]
    assert Counter(left) + sum((Counter({k: v * n for k, v in Counter(s).items()}) for s, n in fixed), Counter()) == Counter(lengths)
    assert all(sum(s) <= 10 for s, _ in fixed)
    assert sum(n for _, n in fixed) + _fewest(left, 10) == _fewest(lengths, 10)


@pytest.mark.parametrize("plan", [best_fit_decreasing, plan_packing])
def test_runs_place_each_piece_once(plan):
    counts = {10: 3, 7: 5, 3: 9, 2: 1, 1: 30}
    places = Counter()
    ranks = defaultdict(set)
    for run in plan(counts, 10):
        later = [r.first_rank for r in plan(counts, 10) if r.length == run.length and r.first_rank > run.first_rank]
        for rank in range(run.first_rank, min(later, default=counts[run.length])):
            sequence, place = divmod(rank - run.first_rank, run.per_sequence)
            ranks[run.length].add(rank)
            for at in range(run.length):
                places[run.sequence + sequence, run.offset + place * run.length + at] += 1
    assert {k: len(v) for k, v in ranks.items()} == counts
    assert set(places.values()) == {1} and max(at for _, at in places) < 10
