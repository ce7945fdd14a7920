"""Shards of a collection in the order of a Hilbert curve through its metadata.

Each metadata column is a dimension, cut into steps that hold about as many
documents each.  A Hilbert curve visits all cells of that grid so that cells near
each other on the curve are near in every dimension.  Documents are stored in
that order: a file then covers a short range of each column, and a reader that
filters on any of them skips most files by their statistics.

Shards are consecutive runs of the curve with equally many documents.  Where a
run ends is known from a first pass over the keys alone, so the texts are moved
once and written once.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from sparkyard.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id counts a partition's rows in its low 33 bits


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Position of each cell on the Hilbert curve through a grid with ``2^bits`` steps a side.

    After J. Skilling, "Programming the Hilbert curve" (2004): undo the turns of
    the curve from the coarsest level down, then read the coordinates' bits as
    a Gray code.
    """
    axes = [np.array(c, np.int64) for c in cells]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swapped)
            if axis:
                axes[axis] = axes[axis] ^ swapped
    for axis in range(1, len(axes)):
        axes[axis] = axes[axis] ^ axes[axis - 1]
    turns = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turns ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ turns) >> level & 1
    return index


def _as_numbers(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Each dimension as a double in the same order; null comes first.

    Of text only seven bytes count, those after the beginning that all values share.
    """
    kinds = {c: docs.schema[c].dataType for c in dimensions}
    texts = [c for c, kind in kinds.items() if isinstance(kind, (StringType, BinaryType))]
    ends = docs.agg(*[f(F.col(c).cast("binary")) for c in texts for f in (F.min, F.max)]).first() if texts else ()
    shared = {c: len(os.path.commonprefix([bytes(ends[2 * i] or b""), bytes(ends[2 * i + 1] or b"")])) for i, c in enumerate(texts)}
    numbers = []
    for c, kind in kinds.items():
        if c in shared:
            rest = F.hex(F.substring(docs[c].cast("binary"), shared[c] + 1, 7))
            number = F.conv(F.rpad(rest, 14, "0"), 16, 10).cast("double")
        else:
            number = docs[c].cast("timestamp").cast("double") if kind.typeName() in ("date", "timestamp", "timestamp_ntz") else docs[c].cast("double")
        numbers.append(F.coalesce(number, F.lit(float("-inf"))))
    return numbers


def _quantiles(rows: DataFrame, columns: Sequence[str], parts: int) -> list[np.ndarray]:
    """Bounds that cut each column's values into ``parts`` of about equal size."""
    shares = [i / parts for i in range(1, parts)]
    found = rows.agg(*[F.percentile_approx(c, shares, 100 * parts) for c in columns]).first() if shares else [None] * len(columns)
    return [np.array(bounds if bounds is not None else []) for bounds in found]


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    shards: int = 24,
    bits: int = 5,
    file_bytes: int = 128 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write ``docs`` to folders ``shard=0, 1, ...`` below ``path`` and return what was written.

    Every row keeps its columns and gets its ``shard`` and its ``slot`` there,
    from 0 without gaps; columns of these names in ``docs`` are replaced.  The
    shards' numbers of rows differ by at most one.  ``dimensions`` may be
    numbers, times or text; ``file_bytes`` is about how much text a file holds.

    Null values are the lowest of their dimension.  Null ids and texts, and
    repeated rows, are stored like any other; an empty table gives no rows.
    """
    spark = docs.sparkSession
    if bits * len(dimensions) > 40:
        raise ValueError("the cells of all dimensions must be told apart by 40 bits")
    names = [f"d{i}" for i in range(len(dimensions))]
    numbers = _as_numbers(docs, dimensions)
    steps = _quantiles(docs.select(*[n.alias(c) for n, c in zip(numbers, names)]), names, 1 << bits)
    spare = 63 - bits * len(dimensions)

    @F.pandas_udf("bigint")
    def place(tie: pd.Series, *values: pd.Series) -> pd.Series:
        cells = [np.searchsorted(bounds, v.to_numpy(), side="right") for bounds, v in zip(steps, values)]
        return pd.Series(hilbert_index(cells, bits) << spare | tie.to_numpy() & (1 << spare) - 1)

    # Within a cell the order is that of a hash, so that a cell with most of the rows can be cut anywhere.
    placed = place(F.xxhash64(docs[doc_id], docs[text]), *numbers)
    size = F.coalesce(F.octet_length(docs[text].cast("string")), F.lit(0)).cast("bigint")
    keys = cut_lineage(docs.select(placed.alias("place"), size.alias("size")), "curve-places")
    files = max(shards, -(-(keys.agg(F.sum("size")).first()[0] or 0) // file_bytes))
    cuts = _quantiles(keys, ["place"], files)[0]

    @F.pandas_udf("int")
    def file_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, at.to_numpy(), side="right").astype(np.int32))

    counts = dict(keys.select(file_of("place").alias("file")).groupBy("file").count().collect())
    total, before = sum(counts.values()), 0
    offsets = []
    for file in range(files):
        offsets.append((file, before))
        before += counts.get(file, 0)

    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    row = docs.select(F.struct(*[docs[c] for c in own]).alias("doc"), placed.alias("place")).withColumn("file", file_of("place"))
    ordered = row.repartitionById(files, F.col("file")).sortWithinPartitions("place", F.col("doc")[doc_id])
    here = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # One row a file, so the table stays small.
    known = F.broadcast(spark.createDataFrame(offsets, "file int, before bigint"))
    at = ordered.withColumn("here", here).join(known, "file").withColumn("at", F.col("before") + F.col("here"))
    shard = F.expr(f"at * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    cut = at.withColumn("shard", shard).withColumn("slot", F.col("at") - first)
    result = cut.select("doc.*", "slot", F.col("shard").cast("int").alias("shard")).sortWithinPartitions("shard", "slot")
    result.write.partitionBy("shard").parquet(path)
    return spark.read.schema(result.schema).parquet(path)
