"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set if more than half of the document's shingle hashes
have it set.  Two fingerprints are linked if they differ in few bits, and
documents connected by links form a component.

Links are found without comparing all fingerprints.  The 64 bits are cut into
segments; if two fingerprints differ in at most ``d`` bits, then in at least one
segment they differ in no more than that segment's small radius.  Each
fingerprint is filed in its segment's table under the segment's value and under
the values of the Hamming ball below it, those with up to ``radius`` set bits
cleared.  Two values within the radius share such an entry: the bits they have in
common.  Entries with several fingerprints are verified over all 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkyard.llm.hot_keys import join_groups
from sparkyard.llm.tokens import utf8_texts
from sparkyard.operators.graph import connected_components
from sparkyard.session import cut_lineage, unused_name

# Hashes turned to bits at once: 64 bytes each.
_HASHES_AT_ONCE = 1 << 14
# An entry with more fingerprints is verified in pairs of blocks of this size, in different tasks.
_BLOCK = 8192
# Entries up to this size are compared pair by pair for all entries together.
_SMALL = 8


def fingerprints(docs: DataFrame, shingle_words: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, digest)``: 64 bits as a bigint, 0 for a text without words, and the text's SHA-256.

    A-Z are lower-cased, words are separated by ASCII white space, and each
    shingle of ``shingle_words`` words, joined by spaces, is hashed by XXH64
    with seed 42.  Repeated shingles count each time.  A shorter text is one
    shingle.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            found = [(_fingerprint(t, shingle_words), hashlib.sha256(t).hexdigest()) for t in utf8_texts(batch.column("text"))]
            bits = np.array([f for f, _ in found], np.uint64).view(np.int64)
            columns = [batch.column("doc_id"), pa.array(bits), pa.array([d for _, d in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "fingerprint", "digest"])

    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint bigint, digest string")


def _fingerprint(text: bytes, n: int) -> int:
    import numpy as np
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    # A shingle is a slice of the joined text, from its first word's start to its last word's end.
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(n, len(words))
    first, last = starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(first), _HASHES_AT_ONCE):
        spans = zip(first[at : at + _HASHES_AT_ONCE], last[at : at + _HASHES_AT_ONCE])
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(first), bitorder="little").view("<u8")[0])


def segment_entries(fingerprint: Column, max_distance: int = 4, segments: int = 3) -> Column:
    """Array of the table entries of one fingerprint, for all its segments.

    The radii add up to just enough: the sum of radius + 1 over the segments
    exceeds ``max_distance``.
    """
    entries, shift = [], 0
    for i in range(segments):
        width = 64 // segments + (i >= segments - 64 % segments)
        radius = (max_distance + 1 + segments - 1 - i) // segments - 1
        value = F.shiftrightunsigned(fingerprint, shift).bitwiseAND(F.lit((1 << width) - 1))
        tag = F.lit(i << 56)
        for cleared in range(radius + 1):
            for bits in combinations(range(width), cleared):
                mask = sum(1 << b for b in bits)
                here = value.bitwiseAND(F.lit(mask)) == mask
                key = value.bitwiseXOR(F.lit(mask)).bitwiseOR(tag)
                entries.append(F.when(here, key) if mask else key)
        shift += width
    return F.filter(F.array(*entries), lambda key: key.isNotNull())


def _links(groups: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the fingerprints of each entry just as all its close pairs would.

    Rows come sorted by entry.
    """
    import numpy as np

    held = np.empty((2, 0), np.int64)
    for batch in _with_end(groups):
        if batch is None:
            ready, held = held, held[:, :0]
        else:
            # An entry ends when another one begins; the last of a batch may go on in the next.
            block = np.array([batch.column("bucket").to_numpy(), batch.column("fingerprint").to_numpy()])
            held = np.concatenate([held, block], axis=1)
            last = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
            ready, held = held[:, :last], held[:, last:]
        if not ready.shape[1]:
            continue
        keys, values = ready
        begin = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(begin, len(keys)))
        size_here = np.repeat(sizes, sizes)
        ends: list[tuple] = []
        for step in range(1, _SMALL):
            at = np.flatnonzero((keys[step:] == keys[:-step]) & (size_here[step:] <= _SMALL))
            close = np.bitwise_count((values[at] ^ values[at + step]).view(np.uint64)) <= max_distance
            ends.append((values[at[close]], values[at[close] + step]))
        for i in np.flatnonzero(sizes > _SMALL):
            ends += _forest(values[begin[i] : begin[i] + sizes[i]], max_distance)
        src, dst = (np.concatenate(side) for side in zip(*ends))
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _forest(values, max_distance: int) -> list[tuple]:
    """Each connected part of ``values`` as links to its first member; reached ones are not compared again."""
    import numpy as np

    links, left = [], np.unique(values)
    while len(left):
        root, left = left[0], left[1:]
        open_ends = [root]
        while open_ends and len(left):
            near = np.bitwise_count((left ^ open_ends.pop()).view(np.uint64)) <= max_distance
            reached, left = left[near], left[~near]
            if len(reached):
                links.append((np.full(len(reached), root), reached))
                open_ends += reached.tolist()
    return links


def fingerprint_links(distinct: DataFrame, max_distance: int = 4, segments: int = 3) -> DataFrame:
    """``(src, dst)`` links between distinct fingerprints that give the same components as all close pairs."""
    entries = distinct.select(F.explode(segment_entries(F.col("fingerprint"), max_distance, segments)).alias("entry"), "fingerprint")
    crowded = cut_lineage(
        entries.groupBy("entry").count().where(F.col("count") > _BLOCK)
        .select(F.col("entry").alias("_entry"), F.ceil(F.col("count") / _BLOCK).alias("_blocks")),
        "crowded-entries",
    )
    # A crowded entry becomes one bucket for each pair of its blocks; every other entry is one bucket.
    blocks = F.coalesce("_blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64("entry", F.least(own, other), F.greatest(own, other)))
    bucket = F.when(F.col("_blocks").isNull(), F.array(F.xxhash64("entry"))).otherwise(pairs)
    dealt = entries.join(crowded, F.col("entry") == F.col("_entry"), "left").select(F.explode(bucket).alias("bucket"), "fingerprint")
    return (
        dealt.repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(lambda groups: _links(groups, max_distance), "src bigint, dst bigint")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``(doc_id, fingerprint, component_id, kept, digest)``: one row per row of ``docs``.

    ``component_id`` is the smallest id of the component.  Null and empty texts
    have fingerprint 0 and are linked like any other.  Null ids are never the
    smallest, so a component of null ids has a null one; repeated rows give
    repeated rows.  Of the texts with the smallest id, the one with the smallest
    ``digest`` is kept.  Rows repeated with the same id and text are all marked as
    kept; :func:`keep_representatives` leaves one.  An empty table gives no rows.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "digest")).alias("least")
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(least, F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    linked = cut_lineage(fingerprint_links(distinct, max_distance, segments).distinct(), "fingerprint-links")
    roots = connected_components(linked).select(F.col("hero_id").alias("fingerprint"), F.col("component_id").alias("root"))
    rooted = cut_lineage(
        distinct.join(roots, "fingerprint", "left").select("fingerprint", "least", "n", F.coalesce("root", "fingerprint").alias("root")),
        "rooted-fingerprints",
    )
    stays = cut_lineage(rooted.groupBy("root").agg(F.min("least").alias("stays"), F.count(F.lit(1)).alias("members")), "components")
    named = cut_lineage(join_groups(rooted, stays, "root", "members", rooted.count()).select("fingerprint", "n", "stays"), "named-fingerprints")
    kept = F.col("doc_id").eqNullSafe(F.col("stays.id")) & (F.col("digest") == F.col("stays.digest"))
    whole = join_groups(marked, named, "fingerprint", "n", marked.count())
    return whole.select("doc_id", "fingerprint", F.col("stays.id").alias("component_id"), kept.alias("kept"), "digest")


def keep_representatives(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each component, told apart by id and text."""
    def key(digest: Column, id_: Column) -> Column:
        return F.concat_ws(" ", digest, id_.cast("string"))

    rows = found.groupBy(key(F.col("digest"), F.col("doc_id")).alias("_other")).agg(F.first("kept").alias("_stays"), F.count(F.lit(1)).alias("_n"))
    # Written first, so that Spark knows how few they are before it plans the joins with the texts.
    others = cut_lineage(rows.where(~F.col("_stays") | (F.col("_n") > 1)), "near-copies")
    row = unused_name(docs, "row")
    marked = docs.withColumn(row, key(F.sha2(F.coalesce(docs[text].cast("string"), F.lit("")), 256), docs[doc_id]))
    single = marked.join(others, F.col(row) == F.col("_other"), "left_anti")
    # Only rows that were sent several times need to be brought together.
    repeated = marked.join(others.where("_stays"), F.col(row) == F.col("_other"), "left_semi").dropDuplicates([row])
    return single.unionByName(repeated).drop(row)
