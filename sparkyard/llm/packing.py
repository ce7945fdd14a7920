"""Packing documents into as few training sequences as possible.

A set of pieces dominates another when sharing a sequence among the first can
never need more sequences in all.  Martello and Toth's reduction fixes such
sets for good, longest piece first:

* a piece that no other fits beside stays alone;
* two pieces that fill a sequence exactly belong together;
* if only one more piece fits beside a piece, the longest that fits is it;
* if at most two more fit, either the longest single one dominates every
  fitting pair, or one pair dominates all others.

What the reduction leaves is packed best-fit.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.llm.pieces import token_pieces
from sparkyard.llm.placement import Run, best_fit_decreasing, place, rank_within
from sparkyard.session import cut_lineage


class _Lengths:
    """The pieces not yet fixed: how many of each length."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = {length: n for length, n in counts.items() if n}
        self._order = sorted(self.counts)

    def remove(self, used: Counter, times: int) -> None:
        for length, n in used.items():
            self.counts[length] -= n * times
            if not self.counts[length]:
                del self.counts[length]
                del self._order[bisect_left(self._order, length)]

    def least(self, n: int, without: int, above: int = 0) -> list[int]:
        """The ``n`` shortest pieces longer than ``above``, one piece of length ``without`` set aside."""
        found: list[int] = []
        for i in range(bisect_right(self._order, above), len(self._order)):
            length = self._order[i]
            found += [length] * min(n, self.counts[length] - (length == without))
            if len(found) >= n:
                break
        return found[:n]

    def longest(self, limit: int, without: tuple[int, ...]) -> int:
        """The longest piece of at most ``limit`` beside those ``without``; 0 if there is none."""
        i = bisect_right(self._order, limit) - 1
        while i >= 0 and self.counts[self._order[i]] <= without.count(self._order[i]):
            i -= 1
        return self._order[i] if i >= 0 else 0

    def best_pair(self, limit: int, without: int) -> tuple[int, int]:
        """Two pieces with the largest sum of at most ``limit``, the longer one first."""
        best = (0, 0)
        for i in range(bisect_right(self._order, limit) - 1, -1, -1):
            a = self._order[i]
            if 2 * a <= sum(best):
                break
            if self.counts[a] <= (a == without):
                continue
            b = self.longest(min(a, limit - a), (without, a))
            if b and a + b > sum(best):
                best = (a, b)
        return best


def _dominating(left: _Lengths, length: int, capacity: int) -> tuple[int, ...] | None:
    """A set with ``length`` that dominates every other one with it, or None."""
    room = capacity - length
    least = left.least(3, without=length)
    if not least or least[0] > room:
        return (length,)
    single = left.longest(room, (length,))
    if single == room or len(least) < 2 or sum(least[:2]) > room:
        return length, single
    if len(least) == 3 and sum(least) <= room:
        return None
    a, b = left.best_pair(room, length)
    if single >= a + b:
        return length, single
    # No two pieces longer than b fit, and none longer than a: every other pair is smaller, piece by piece.
    next_ones = left.least(2, without=length, above=b)
    if a == single and (len(next_ones) < 2 or sum(next_ones) > room):
        return length, a, b
    return None


def reduce_by_dominance(counts: Mapping[int, int], capacity: int) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """Fixed sets with the number of times each occurs, and the counts that remain."""
    left, fixed = _Lengths(counts), []
    for length in sorted(left.counts, reverse=True):
        while length in left.counts:
            found = _dominating(left, length, capacity)
            if found is None:
                break
            used = Counter(found)
            # An exact pair or a lone piece dominates however many are left; a set that
            # rests on what else is there is tried anew after each use of a scarce piece.
            times = min(left.counts[k] // n for k, n in used.items())
            fixed.append((found, times))
            left.remove(used, times)
    return fixed, left.counts


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Runs for every piece: the dominating sets first, then best-fit for the rest."""
    fixed, rest = reduce_by_dominance(counts, capacity)
    runs, ranks, sequence = [], Counter(), 0
    for members, times in fixed:
        offset = 0
        for length, n in sorted(Counter(members).items(), reverse=True):
            runs.append(Run(length, ranks[length], sequence, n, offset))
            ranks[length] += n * times
            offset += n * length
        sequence += times
    return runs + best_fit_decreasing(rest, capacity, ranks, sequence)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Where each piece of each document goes.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.
    Pieces are cut as :func:`token_pieces` says.  Null and empty texts take one
    token each; null and repeated ids are packed like any other row; an empty
    table gives no rows; columns besides the two named are not read.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_path, capacity, end_id, doc_id, text), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    order = [F.col(c) for c in ("doc_id", "piece", "start", "ids_crc32")]
    return place(rank_within(pieces, "length", order), plan_packing(counts, capacity))
