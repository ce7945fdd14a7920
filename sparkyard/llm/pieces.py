"""Cutting tokenised documents into pieces that fit a sequence."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sparkyard.llm.tokens import keep_in_worker, pack_ids, read_whole, text_encoder, utf8_texts


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32[, ids])``: every document's ids, cut at ``capacity``.

    A document is its tokens and ``end_id``; only one longer than ``capacity``
    is cut, into full pieces and a rest.  ``ids`` are little-endian unsigned
    16-bit integers, compressed (:func:`unpack_piece`); the checksum is over
    32-bit ones.  A null text is empty and gives one piece of one token.
    """
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast(read_whole(spark, tokenizer_path))
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    key = f"library {hashlib.sha256(source.value.encode()).hexdigest()}"
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    schema += ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        from zstandard import ZstdCompressor

        # One compressor for all pieces: they are short, and making one takes longer than using it.
        compress = ZstdCompressor(level=1).compress
        encode = keep_in_worker(key, lambda: text_encoder(source.value))
        end, step = pack_ids([end_id]), 4 * capacity
        for batch in batches:
            owners, piece, start, length, crc, parts = [], [], [], [], [], []
            for row, value in enumerate(utf8_texts(batch.column("text"))):
                ids = encode(value) + end
                for n, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    owners.append(row)
                    piece.append(n)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        parts.append(compress(np.frombuffer(part, "<u4").astype("<u2").tobytes()))
            columns = [
                batch.column("doc_id").take(pa.array(owners, pa.int64())),
                pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int64()),
                pa.array(crc, pa.int64()),
            ] + [pa.array(parts, pa.binary())] * with_ids
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    return rows.mapInArrow(cut, schema)


def unpack_piece(ids: bytes, length: int):
    """The ids of a piece of ``length`` tokens as a numpy array."""
    import numpy as np

    return np.frombuffer(pa.decompress(ids, 2 * length, "zstd", asbytes=True), "<u2")
