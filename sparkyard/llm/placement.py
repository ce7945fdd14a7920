"""Placing pieces of known length into sequences of a fixed capacity.

Lengths are whole numbers up to the capacity, so a table of how many pieces
have each length describes any collection in at most ``capacity`` rows.  The
plan is made on that table alone and is as good as one made over all pieces.
It is a list of runs: pieces of one length, by their rank among the pieces of
that length, go to consecutive sequences.  Spark then ranks the pieces and
looks up each one's run, so no task or process holds more than its own rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Run(NamedTuple):
    """Pieces ``first_rank, ...`` of ``length``: ``per_sequence`` in each sequence from ``sequence`` on."""

    length: int
    first_rank: int
    sequence: int
    per_sequence: int
    offset: int


class FreeSpace:
    """Open sequences by free space, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self._size = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._size)
        self._groups: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, free: int, sequence: int, count: int) -> None:
        """``count`` sequences from ``sequence`` on have ``free`` tokens left."""
        if free and count:
            self._groups[free].append((sequence, count))
            self._mark(free, True)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """``(free, sequence, count)`` of the least free space that holds ``length``."""
        node = self._size + length
        if not self._any[node]:
            # Up to the first right-hand neighbour with an entry, then down to its left-most one.
            while node > 1 and (node & 1 or not self._any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._size:
                node = 2 * node if self._any[2 * node] else 2 * node + 1
        free = node - self._size
        groups = self._groups[free]
        sequence, count = groups.pop()
        if not groups:
            self._mark(free, False)
        return free, sequence, count

    def _mark(self, free: int, filled: bool) -> None:
        node = self._size + free
        self._any[node] = filled
        while node > 1:
            node >>= 1
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int, ranks: Mapping[int, int] | None = None, sequence: int = 0
) -> list[Run]:
    """Runs that place ``counts`` pieces of each length, longest first, each where it fits tightest.

    ``ranks`` are the ranks to start from (0) and ``sequence`` is the first
    free sequence number, for a plan that continues another.
    """
    free_space, runs = FreeSpace(capacity), []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], (ranks or {}).get(length, 0)
        while left:
            found = free_space.take(length)
            if found is None:
                per = capacity // length
                opened = -(-left // per)
                found = (capacity, sequence, opened)
                sequence += opened
            free, first, count = found
            per = free // length
            placed = min(left, per * count)
            full, rest = divmod(placed, per)
            runs.append(Run(length, rank, first, per, capacity - free))
            free_space.add(free, first + full + (rest > 0), count - full - (rest > 0))
            free_space.add(free - rest * length, first + full, int(rest > 0))
            free_space.add(free - per * length, first, full)
            left, rank = left - placed, rank + placed
    return runs


def rank_within(pieces: DataFrame, key: str, order: list[Column], rank: str = "rank") -> DataFrame:
    """``pieces`` with each row's 0-based rank among the rows of the same ``key``.

    A key may hold most of the rows: they are ranked in as many parts as a
    shuffle has partitions, and the parts' sizes give each part its start.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_key", "_of", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    here = F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order))
    ranked = dealt.withColumn("_here", here).join(
        starts, (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_of"))
    )
    return ranked.select(*pieces.columns, (F.col("_start") + F.col("_here") - 1).alias(rank))


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Complex numbers, which numpy orders by their first part, then their second; exact below 2^53."""
    return first + 1j * second


def place(ranked: DataFrame, runs: list[Run]) -> DataFrame:
    """``ranked`` pieces (``length``, ``rank``) with their ``sequence_id`` and ``offset``.

    The runs grow with the capacity, not with the data.
    """
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    # Pairs of length and first rank in order; as numbers they are too large for 64 bits.
    starts = _pairs(table[:, 0], table[:, 1])

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = table[np.searchsorted(starts, _pairs(length.to_numpy(), rank.to_numpy()), side="right") - 1]
        sequence, place = np.divmod(rank.to_numpy() - run[:, 1], run[:, 3])
        return pd.DataFrame({"sequence_id": run[:, 2] + sequence, "offset": run[:, 4] + place * length.to_numpy()})

    placed = ranked.withColumn("_place", find("length", "rank"))
    return placed.select(*[c for c in ranked.columns if c != "rank"], "_place.sequence_id", "_place.offset")
