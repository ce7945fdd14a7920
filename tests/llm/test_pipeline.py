"""The corpus pipeline stage by stage on odd rows, and the jobs' digests."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

from corpus_pipeline import STAGES, run
from sparkyard.llm import jobs
from sparkyard.session import cut_lineage


def _bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_stages_on_odd_rows(spark, odd_docs, odd_texts):
    long = " ".join(f"{word} stone" for word in odd_texts[1].split() * 4)
    # A credential made up for the test, and a near copy of a long text.
    planted = [(900, f"{long} password=zq81kfm2x9 over"), (901, long), (902, f"{long} again")]
    extra = [(i, t, "en", "src0", len(t), "x", "y", 1) for i, t in planted]
    docs = odd_docs.unionByName(spark.createDataFrame(extra, odd_docs.schema))
    kept = {}
    for name, stage in STAGES[:-1]:
        columns = docs.columns
        docs = cut_lineage(stage(spark, docs, ""), "stage")
        assert docs.columns == columns
        kept[name] = docs.collect()
    assert all(_bare(r.text) for r in kept["language"])
    # Every distinct text that has words stays once.
    texts = Counter(_bare(r.text) for r in kept["exact copies"])
    assert texts == Counter({_bare(r.text) for r in kept["language"]})
    assert len({901, 902} & {r.doc_id for r in kept["near copies"]}) < 2
    masked = {r.doc_id: r for r in kept["secrets"]}
    assert len(kept["secrets"]) == len(kept["near copies"])
    assert not any("zq81kfm2x9" in r.text for r in kept["secrets"])
    assert all(r.n_chars == len(r.text) for r in masked.values())
    packed = STAGES[-1][1](spark, docs, "").collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == Counter(r.doc_id for r in kept["secrets"])


def test_run_reads_the_table(spark, odd_dir):
    assert run(spark, odd_dir).where("offset + length > 4096").count() == 0


def _plain_secrets(text):
    """``(start, order, kind, end)`` of every stated secret, by trying each format's expression on the whole text."""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if m[1].isascii() and len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_secrets_against_plain_expressions(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = jobs.document_secrets(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            found = _plain_secrets(texts[r.doc_id])
            joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
            assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
            assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == kind for _, _, k, _ in found) for kind in ("assign", "access", "hex")]
            assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))


def test_held_out_labels(spark, odd_dir):
    rows = jobs.document_toxicity(spark, odd_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)


def test_archived_pages(spark, odd_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    first = defaultdict(int)
    for page, html in pages.items():
        first[html] = max(first[html], page)
    found = {r.page_id: r for r in jobs.page_archives(spark, odd_dir).collect()}
    assert found.keys() == pages.keys()
    for page, html in pages.items():
        r = found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first[html] == page else ("revisit", first[html]))


def test_shards_hold_every_document(spark, odd_dir):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = jobs.document_shards(spark, odd_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in counts.items() for i in range(n)}
