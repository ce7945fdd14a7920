"""Whitening of embeddings by their principal components.

The components are eigenvectors of the vectors' covariance V, which is never
formed.  A block of directions Q is improved in rounds: a Chebyshev polynomial
of V, built by its three-term recurrence from products V Q, damps the part of the
spectrum that is not wanted, then QR and a Rayleigh-Ritz step turn the block to
the best directions in it.  Each product is one pass over the centred vectors
on Spark.  Rounds end when the residuals certify the components.

Vectors are scaled to whole numbers first, so that sums and squared deviations
are exact whatever the order in which Spark adds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.session import cut_lineage

# Entries of a block: 1 MB.
_BLOCK_ENTRIES = 1 << 17
# Scaled entries from here on have no exact double or could overflow a block's sum.
_LARGEST = float(1 << 45)


def _blocks(batches: Iterator[pa.RecordBatch], scale: int, shift: int) -> Iterator[pa.RecordBatch]:
    """The vectors without null, NaN or infinite entries as blocks of whole numbers."""
    for batch in batches:
        vectors = batch.column("vector")
        entries = vectors.flatten().cast(pa.float64())
        of_row = pc.list_parent_indices(vectors).to_numpy()
        usable = pc.fill_null(pc.greater(pc.list_value_length(vectors), 0), False).to_numpy(zero_copy_only=False).copy()
        scaled = np.floor(scale * entries.to_numpy(zero_copy_only=False))
        usable[of_row[~(np.abs(scaled) < _LARGEST)]] = False
        if not usable.any():
            continue
        lengths = np.unique(pc.list_value_length(vectors).filter(pa.array(usable)).to_numpy())
        if len(lengths) > 1:
            raise ValueError(f"vectors have different lengths: {lengths.tolist()}")
        dims = int(lengths[0])
        values = (scaled[usable[of_row]] + shift).astype("<i8").reshape(-1, dims)
        ids = batch.column("vec_id").filter(pa.array(usable))
        step = max(1, _BLOCK_ENTRIES // dims)
        starts = range(0, len(values), step)
        yield pa.record_batch(
            [
                pa.array([ids[at : at + step].to_pylist() for at in starts], pa.list_(ids.type)),
                pa.array([len(values[at : at + step]) for at in starts], pa.int64()),
                pa.array([values[at : at + step].tobytes() for at in starts], pa.binary()),
            ],
            ["ids", "n", "vectors"],
        )


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for n, vectors in zip(batch.column("n").to_pylist(), batch.column("vectors")):
            yield np.frombuffer(vectors.as_buffer(), "<i8").reshape(n, -1)


class _Centre:
    """The exact mean ``totals / n`` as whole numbers and a remainder below one."""

    def __init__(self, n: int, totals: list[int]):
        self.n = n
        self._whole = np.array([t // n for t in totals], np.int64)
        self._rest = np.array([t % n for t in totals], object)
        self._fraction = np.array([t % n / n for t in totals])

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self._whole) - self._fraction

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sums of ``(n x - totals)^2`` over the dimensions, exact."""
        apart = x - self._whole
        largest = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        kind = np.int64 if x.shape[1] * largest**2 < 1 << 63 else object
        return ((self.n * apart.astype(kind) - self._rest.astype(kind)) ** 2).sum(axis=1).tolist()


def _totals(blocks: DataFrame) -> _Centre | None:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0
        for x in _matrices(batches):
            total, n = total + x.sum(axis=0).astype(object), n + len(x)
        if n:
            columns = [pa.array(range(len(total))), pa.array([n] * len(total)), pa.array(map(Decimal, total), pa.decimal128(38, 0))]
            yield pa.record_batch(columns, ["dimension", "n", "total"])

    sums = blocks.select("n", "vectors").mapInArrow(add, "dimension bigint, n bigint, total decimal(38,0)")
    rows = sums.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    if len({row["n"] for row in rows}) > 1:
        raise ValueError("vectors have different lengths")
    return _Centre(rows[0]["n"], [int(row["total"]) for row in rows]) if rows else None


def _summed(blocks: DataFrame, centre: _Centre, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The mean over all vectors of what ``part`` makes of each block of centred ones, a matrix of ``width`` columns.

    Tasks add up their own blocks and Spark adds up the tasks' rows, so only the sum reaches the driver.
    """
    names = [f"c{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(centre.centred(x)) for x in _matrices(batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(range(len(total))), *map(pa.array, total.T)], ["row", *names])

    rows = blocks.select("n", "vectors").mapInArrow(add, ", ".join(["row bigint", *[f"{c} double" for c in names]]))
    summed = rows.groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).orderBy("row").collect()
    return np.array([row[1:] for row in summed]) / centre.n


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray],
    dims: int,
    wanted: int,
    degree: int = 12,
    tolerance: float = 1e-13,
    max_rounds: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors of a matrix V without negative ones.

    ``product`` gives V Q.  A pair is certified when the length of V q - e q is
    at most ``tolerance`` times the largest eigenvalue.
    """
    size = min(dims, 4 * wanted)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, size)))[0]
    for _ in range(max_rounds):
        image = product(block)
        ritz = block.T @ image
        values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        apart = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if apart.max() <= tolerance * values[0]:
            return values[:wanted], block[:, :wanted]
        # The unwanted spectrum lies in [0, edge], which the polynomial maps to [-1, 1].
        half = max(values[-1], 1e-9 * values[0]) / 2
        before, block = block, image / half - block
        for _ in range(degree - 1):
            before, block = block, 2 * (product(block) / half - block) - before
            # One factor for both keeps the recurrence and avoids overflow.
            longest = np.linalg.norm(block, axis=0).max()
            before, block = before / longest, block / longest
        block = np.linalg.qr(block)[0]
    raise RuntimeError(f"components not certified after {max_rounds} rounds: residual {apart.max() / values[0]:.1e}")


def whiten(
    vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for each vector and component.

    * entries ``c`` are taken as ``floor(scale c) + shift``;
    * ``n``: the number of vectors used; ``deviation``: the sum over dimensions
      of ``(n x - sum of x)^2``, exact;
    * ``whitened``: the centred vector along the component, in standard deviations;
    * ``explained``: the component's share of the total variance;
    * ``identity_error``: how far the covariance of all whitened vectors is from
      the identity, the same in every row.

    Null and empty vectors and those with a null, NaN, infinite or huge entry
    (2^45 after scaling) are left out.  Repeated vectors and ids count each time.
    Components without variance are left out, so equal vectors, like an empty
    table, give no rows.  Vectors of different lengths raise an error.
    """
    rows = vectors.select(vectors[vec_id].alias("vec_id"), vectors[vector].cast("array<double>").alias("vector"))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    made = rows.mapInArrow(lambda batches: _blocks(batches, scale, shift), f"ids array<{id_type}>, n bigint, vectors binary")
    blocks = cut_lineage(made, "vector-blocks")
    schema = f"vec_id {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    centre = _totals(blocks)
    variance = _summed(blocks, centre, lambda c: (c * c).sum(axis=0)[:, None], 1).sum() if centre else 0.0
    if not variance:
        return vectors.sparkSession.createDataFrame([], schema)

    def product(block: np.ndarray) -> np.ndarray:
        return _summed(blocks, centre, lambda c: c.T @ (c @ block), block.shape[1])

    dims = len(centre._whole)
    values, directions = leading_eigenvectors(product, dims, min(components, dims))
    spread = values > 1e-12 * values[0]
    values, directions = values[spread], directions[:, spread]
    to_white = directions / np.sqrt(values)
    count = len(values)
    covariance = _summed(blocks, centre, lambda c: (c @ to_white).T @ (c @ to_white), count)
    error = float(np.abs(covariance - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch.column("ids"), _matrices([batch])):
                n = len(x)
                deviations = pa.array(map(Decimal, centre.deviations(x)), pa.decimal128(38, 0))
                of_row = pa.array(np.repeat(np.arange(n), count))
                columns = [
                    ids.values.take(of_row),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), n)),
                    pa.array(np.full(n * count, centre.n)),
                    deviations.take(of_row),
                    pa.array((centre.centred(x) @ to_white).ravel()),
                    pa.array(np.tile(values / variance, n)),
                    pa.array(np.full(n * count, error)),
                ]
                yield pa.record_batch(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(project, schema)
