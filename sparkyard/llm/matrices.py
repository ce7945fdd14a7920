"""Packed token matrices, ready to be read into a training loop.

Documents are tokenised, cut losslessly at the sequence length and packed
best-fit-decreasing; a segment tree over the free space of open sequences finds
the tightest fit.  The packed ids are then gathered into matrices of a fixed
number of sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.llm.pieces import token_pieces, unpack_piece
from sparkyard.llm.placement import best_fit_decreasing, place, rank_within
from sparkyard.session import cut_lineage

_SCHEMA = (
    "matrix_id bigint, n_sequences int, capacity int, ids binary, cu_seqlens array<int>, position_ids binary, "
    "doc_ids array<{id}>, starts array<bigint>"
)


def packed_matrices(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    pad_id: int = 0,
    rows_per_matrix: int = 32,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per matrix of up to ``rows_per_matrix`` packed sequences.

    * ``ids``: ``n_sequences x capacity`` token ids, row by row, little-endian
      unsigned 16-bit (the vocabulary must fit); the end of a row is filled
      with ``pad_id``;
    * ``cu_seqlens``: where segments begin in the flattened matrix, with its
      size at the end; padding is a segment of its own;
    * ``position_ids``: positions in the same layout, from 0 in each segment;
    * ``doc_ids``, ``starts``: each segment's document and how many of its ids
      came before; null for padding.

    Null and empty texts take one token, ``end_id``.  Null and repeated ids are
    packed like any other row.  An empty table gives no matrices.
    """
    if capacity > 1 << 16:
        raise ValueError("positions are stored in 16 bits: the capacity can be 65,536 at most")
    pieces = cut_lineage(token_pieces(docs, tokenizer_path, capacity, end_id, doc_id, text, with_ids=True), "token-ids")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    order = [F.col(c) for c in ("doc_id", "piece", "start", "ids_crc32")]
    placed = place(rank_within(pieces, "length", order), best_fit_decreasing(counts, capacity))
    rows = placed.select(
        F.expr(f"sequence_id div {rows_per_matrix}").alias("matrix_id"), "sequence_id", "offset", "doc_id", "start", "length", "ids"
    )
    schema = _SCHEMA.format(id=rows.schema["doc_id"].dataType.simpleString())
    names = [column.split()[0] for column in schema.split(", ")]

    def build(group: pa.Table) -> pa.Table:
        made = _matrix(group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]), capacity, pad_id)
        types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(group.schema.field("doc_id").type), pa.list_(pa.int64())]
        return pa.table([pa.array([value], kind) for value, kind in zip(made, types)], names=names)

    return rows.groupBy("matrix_id").applyInArrow(build, schema)


def _matrix(pieces: pa.Table, capacity: int, pad_id: int) -> tuple:
    """The columns of one matrix from its pieces, in order of sequence and offset."""
    import numpy as np

    sequences = pieces["sequence_id"].to_numpy()
    row = np.unique(sequences, return_inverse=True)[1]
    n_rows = int(row[-1]) + 1
    ids = np.full(n_rows * capacity, pad_id, "<u2")
    positions = np.zeros(n_rows * capacity, "<u2")
    starts, owners, before = [], [], []
    filled = 0

    def pad(until: int) -> None:
        if filled < until:
            positions[filled:until] = np.arange(until - filled)
            starts.append(filled)
            owners.append(None)
            before.append(None)

    columns = (pieces[c].to_pylist() for c in ("offset", "doc_id", "start", "length", "ids"))
    for r, offset, owner, start, length, part in zip(row.tolist(), *columns):
        at = r * capacity + offset
        pad(at)
        filled = at + length
        ids[at:filled] = unpack_piece(part, length)
        positions[at:filled] = np.arange(filled - at)
        starts.append(at)
        owners.append(owner)
        before.append(start)
    pad(n_rows * capacity)
    matrix_id = pieces["matrix_id"][0].as_py()
    return matrix_id, n_rows, capacity, ids.tobytes(), [*starts, n_rows * capacity], positions.tobytes(), owners, before
