"""Probabilistic automata learned from example strings by merging states (ALERGIA).

The examples form a prefix tree with counts.  From the root outwards, a state is
merged into an earlier one if their next letters, and all that follows, have
compatible frequencies by Hoeffding's bound.  What is left is a small automaton
that gives every string a probability, also strings never seen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable


class Automaton:
    """Letter frequencies and transitions by state, with the lengths of the examples."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self._next: list[dict[str, int]] = [{}]
        self._seen: list[dict[str, int]] = [{}]
        self._ended: list[int] = [0]
        self._lengths: Counter = Counter()
        for example in examples:
            self._add(example)
        self.examples = sum(self._lengths.values())
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.states = self._merge_states()

    def _add(self, example: str) -> None:
        state = 0
        for letter in example:
            self._seen[state][letter] = self._seen[state].get(letter, 0) + 1
            if letter not in self._next[state]:
                self._next[state][letter] = len(self._next)
                self._next.append({})
                self._seen.append({})
                self._ended.append(0)
            state = self._next[state][letter]
        self._ended[state] += 1
        self._lengths[len(example)] += 1

    def _total(self, state: int) -> int:
        return self._ended[state] + sum(self._seen[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            far = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self._ended[a] / n - self._ended[b] / m) > far:
                return False
            for letter in self._seen[a].keys() | self._seen[b].keys():
                if abs(self._seen[a].get(letter, 0) / n - self._seen[b].get(letter, 0) / m) > far:
                    return False
            pairs += [(self._next[a][c], self._next[b][c]) for c in self._next[a].keys() & self._next[b].keys() if self._next[a][c] != self._next[b][c]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of the tree below ``tree`` to the automaton from ``into`` on."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self._ended[a] += self._ended[b]
            for letter, count in self._seen[b].items():
                self._seen[a][letter] = self._seen[a].get(letter, 0) + count
                if letter in self._next[a]:
                    pairs.append((self._next[a][letter], self._next[b][letter]))
                else:
                    self._next[a][letter] = self._next[b][letter]

    def _merge_states(self) -> list[int]:
        """Merge until every state reached is kept; the kept states, in order of discovery."""
        kept, at = [0], 0
        while at < len(kept):
            state = kept[at]
            at += 1
            # Frequent letters first: their states have the most to say.
            for letter in sorted(self._next[state], key=lambda c: (-self._seen[state][c], c)):
                child = self._next[state][letter]
                if child in kept:
                    continue
                twin = next((k for k in kept if self._compatible(k, child)), None)
                if twin is None:
                    kept.append(child)
                else:
                    self._next[state][letter] = twin
                    self._fold(twin, child)
        return kept

    def score(self, text: str, letters: int = 64) -> float:
        """Log-likelihood per character, with the length's own share.

        A letter never seen in a state counts as one of ``letters`` equally
        likely ones with a small weight, and the state stays.
        """
        state, total = 0, math.log((self._lengths[len(text)] + 0.01) / (self.examples + 1))
        for letter in text:
            n = self._total(state)
            total += math.log((self._seen[state].get(letter, 0) + 0.01) / (n + 0.01 * letters))
            state = self._next[state].get(letter, state)
        return total / max(len(text), 1)
