"""Restoring disguised words: a noisy channel over a character language model.

Writers hide words by look-alike signs (``1d10t``), drawn-out letters and signs or
blanks between letters.  The channel says which letters a sign can stand for and
which signs can be noise; the language model, letter trigrams of plain words, says
which letters follow each other.  Viterbi's algorithm finds the likeliest word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping

# Letters that a sign is used for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
# Log-probabilities of the channel: a sign for a letter, a letter drawn out, noise between letters.
_LOOKALIKE, _DRAWN_OUT, _NOISE = -1.0, -0.5, -3.0

# Signs after which the likeliest letters so far are settled, so that time grows with a word's length only.
_SETTLED = 256

# Punctuation around a word; signs that are hardly ever punctuation may be its first or last letter.
_EDGES = re.compile(r"^[^\w@$]+|[^\w@$]+$")
_DRAWN = re.compile(r"(.)\1\1")
# Single signs set apart by blanks: at least three in a row.
SPACED = re.compile(r"[ \n](\S \S \S(?: \S)*)(?!\S)")


def is_plain(word: str) -> bool:
    """Whether a word is letters only, none three times in a row."""
    return word.isalpha() and not _DRAWN.search(word)


def letter_trigrams(words: Mapping[str, int]) -> Counter:
    """How often three letters follow each other; ``^`` and ``$`` stand for a word's edges.

    Only words of Latin letters count, whose trigrams are a bounded set.
    """
    found: Counter = Counter()
    for word, n in words.items():
        if word < "ɐ" and max(word) < "ɐ" and is_plain(word):
            marked = f"^^{word.lower()}$"
            for i in range(len(marked) - 2):
                found[marked[i : i + 3]] += n
    return found


class Restorer:
    """Restores words under a letter trigram model, given as counts."""

    def __init__(self, trigrams: Mapping[str, int]):
        self._trigrams = dict(trigrams)
        self._pairs: Counter = Counter()
        self._letters: Counter = Counter()
        for trigram, n in self._trigrams.items():
            self._pairs[trigram[:2]] += n
            self._letters[trigram[2]] += n
        self._all = sum(self._letters.values()) + 1

    def _log(self, before: str, letter: str) -> float:
        """Log-probability of ``letter`` after two others, smoothed by its overall share."""
        share = (self._letters[letter] + 0.1) / self._all
        return math.log((self._trigrams.get(before + letter, 0) + 2 * share) / (self._pairs[before] + 2))

    def restore(self, word: str) -> str:
        """The likeliest plain word behind ``word``, in lower case; punctuation around it goes."""
        word = _EDGES.sub("", word.lower()) if not word.isalpha() else word.lower()
        if not word or is_plain(word) or not any(map(str.isalpha, word)):
            return word
        # Best way to each pair of last letters: its log-probability and the letters so far.
        ways: dict[str, tuple[float, str]] = {"^^": (0.0, "")}
        previous, settled = "", []
        for place, sign in enumerate(word, 1):
            choices = [(letter, _LOOKALIKE) for letter in LOOKALIKES.get(sign, "")]
            if sign.isalpha():
                choices.append((sign, 0.0))
            elif not sign.isdigit():
                choices.append(("", _NOISE))
            elif not choices:
                choices.append((sign, 0.0))
            if sign == previous:
                choices.append(("", _DRAWN_OUT))
            reached: dict[str, tuple[float, str]] = {}
            for last, (score, letters) in ways.items():
                for letter, cost in choices:
                    now = score + cost + (self._log(last, letter) if letter else 0.0)
                    state = (last + letter)[-2:]
                    if state not in reached or now > reached[state][0]:
                        reached[state] = (now, letters + letter)
            ways, previous = reached, sign
            if place % _SETTLED == 0:
                last, (_, letters) = max(ways.items(), key=lambda way: way[1])
                settled.append(letters)
                ways = {last: (0.0, "")}
        rest = max((score + self._log(last, "$"), letters) for last, (score, letters) in ways.items())[1]
        return "".join([*settled, rest])


def spaced_words(text: str) -> Iterable[str]:
    """Words whose letters stand apart, with the blanks taken out."""
    return [found.replace(" ", "") for found in SPACED.findall(f" {text}")]


def features(word: str) -> list[str]:
    """What a restored word shows: itself, and its letters four at a time from its edges on."""
    marked = f"^{word}$"
    return [marked, *[marked[i : i + 4] for i in range(len(marked) - 3)]]

