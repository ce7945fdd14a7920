"""Byte-pair encoding and decoding of whole documents with a merge tree.

A word starts as its byte-level letters, the last one carrying the end-of-word
mark.  A segment tree stands over the ranks of all adjacent pairs; its root is
the leftmost pair of the lowest rank.  Merging that pair changes at most three
leaves, so a word of n letters costs O(n log n), also one of a million letters.
The root is empty once no pair can merge.

Decoding looks the ids up in the vocabulary and joins the tokens by spaces, as
a tokenizer file without a decoder asks for.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sparkyard.llm.tokens import ChunkMemory, WordTokenizer, byte_letters, keep_in_worker, pack_all, read_whole, utf8_texts

_NO_MERGE = 1 << 62
_POSITIONS = 1 << 32
# Words whose ids a Python worker remembers beside those of chunks: merging takes longer than looking up.
_MEMORY_WORDS = 100_000


class MergeTreeEncoder:
    """BPE of single words over the vocabulary and merges of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self._end = model.get("end_of_word_suffix") or ""
        self._merge: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merge[self.ids[left], self.ids[right]] = (rank * _POSITIONS, self.ids[left + right])

    def encode(self, word: str) -> list[int]:
        """Token ids of one byte-level word."""
        ids, merge = self.ids, self._merge
        symbols = [ids[c] for c in word[:-1]] + [ids[word[-1] + self._end]]
        n = len(symbols)
        if n == 1:
            return symbols
        size = 1 << (n - 1).bit_length()
        # Leaves: rank and position of the pair that starts at each symbol.
        tree = [_NO_MERGE] * (2 * size)
        for i in range(n - 1):
            found = merge.get((symbols[i], symbols[i + 1]))
            if found:
                tree[size + i] = found[0] + i
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right

        get = merge.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (root := tree[1]) != _NO_MERGE:
            i = root % _POSITIONS
            j = after[i]
            symbols[i] = joined = merge[symbols[i], symbols[j]][1]
            symbols[j] = -1
            after[i] = k = after[j]
            tree[size + j] = _NO_MERGE
            if k < n:
                before[k] = i
                found = get((joined, symbols[k]))
                tree[size + i] = found[0] + i if found else _NO_MERGE
            else:
                tree[size + i] = _NO_MERGE
            h = before[i]
            if h >= 0:
                found = get((symbols[h], joined))
                tree[size + h] = found[0] + h if found else _NO_MERGE
            else:
                h = i
            # The three changed leaves share most of the nodes above them.
            h, i, j = size + h >> 1, size + i >> 1, size + j >> 1
            while h:
                left, right = tree[2 * h], tree[2 * h + 1]
                tree[h] = left if left < right else right
                if i != h:
                    left, right = tree[2 * i], tree[2 * i + 1]
                    tree[i] = left if left < right else right
                if j != i:
                    left, right = tree[2 * j], tree[2 * j + 1]
                    tree[j] = left if left < right else right
                h, i, j = h >> 1, i >> 1, j >> 1
        return [s for s in symbols if s >= 0]


def encode_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)``: the token ids of every whole text and the text they decode to.

    ``ids`` is an array of int.  A null or empty text has no ids and decodes to
    an empty text; rows with a null or repeated id are encoded like any other,
    one row out per row in; other columns are not read.
    """
    return _encoded(docs, tokenizer_path, doc_id, text, "ids array<int>, decoded string", _whole)


def encoding_digests(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of what :func:`encode_documents` gives.

    The digests are taken where the ids are made, so that comparing two runs
    over a large collection moves no ids.
    """
    return _encoded(docs, tokenizer_path, doc_id, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", _digests)


def _whole(ids: bytes, decoded: bytes) -> tuple:
    import numpy as np

    return np.frombuffer(ids, "<u4").astype("int32"), decoded.decode()


def _digests(ids: bytes, decoded: bytes) -> tuple:
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()


def _encoder(tokenizer_json: str) -> Callable[[bytes], tuple[bytes, bytes]]:
    """Gives a text's ids and what they decode to, remembering both for each word and chunk."""
    import numpy as np

    model = MergeTreeEncoder(tokenizer_json)
    by_word = ChunkMemory(lambda words: pack_all([model.encode(byte_letters(w)) for w in words]), size=_MEMORY_WORDS)
    words = WordTokenizer(tokenizer_json, by_word.values)
    token_of = {i: t for t, i in {**model.ids, **words.special}.items()}

    def both(chunks: list[bytes]) -> list[tuple[bytes, bytes]]:
        ids = words.encode(chunks)
        return [(i, " ".join(map(token_of.__getitem__, np.frombuffer(i, "<u4").tolist())).encode()) for i in ids]

    memory = ChunkMemory(both)

    def encode(text: bytes) -> tuple[bytes, bytes]:
        found = memory.values(words.chunks(text))
        ids, decoded = zip(*found) if found else ((), ())
        return b"".join(ids), b" ".join(filter(None, decoded))

    return encode


def _encoded(docs: DataFrame, tokenizer_path: str, doc_id: str, text: str, columns: str, result) -> DataFrame:
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast(read_whole(spark, tokenizer_path))
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))

    key = f"merge tree {hashlib.sha256(source.value.encode()).hexdigest()}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = keep_in_worker(key, lambda: _encoder(source.value))
        for batch in batches:
            made = [result(*encode_text(value)) for value in utf8_texts(batch.column("text"))]
            if made:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*made))], names=names)

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}"
    names = ["doc_id"] + [c.split()[0] for c in columns.split(", ")]
    return rows.mapInArrow(encode, schema)
