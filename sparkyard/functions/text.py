"""Tokenisers and text clean-up as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are never part of a word in the Unicode tokeniser: anything
# other than a Unicode letter, a Unicode decimal digit or the underscore.
UNICODE_NON_WORD = r"[^\p{L}\p{Nd}_]+"

# Characters that are never part of a word in the ASCII tokeniser.
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"

# Unicode white space: the ASCII controls tab, line feed, vertical tab, form
# feed and carriage return, U+0085, and the separator categories (spaces, line
# and paragraph separators).
WHITE_SPACE_RUN = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"

# Everything outside 7-bit ASCII.
NON_ASCII = r"[^\x00-\x7F]"


def _non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def unicode_words(text: Column, keep_empty: bool = False) -> Column:
    """Lower-cased words split on runs of non-letters, non-digits and non-underscores.

    With ``keep_empty`` the empty pieces a split leaves at the ends of a line
    (and an empty line's single piece) are kept as words.
    """
    pieces = F.split(F.lower(text), UNICODE_NON_WORD)
    return pieces if keep_empty else _non_empty(pieces)


def ascii_words(text: Column, keep_empty: bool = False) -> Column:
    """Words split on runs of anything but ASCII letters, digits and '_', lower-cased."""
    pieces = F.split(text, ASCII_NON_WORD)
    return F.transform(pieces if keep_empty else _non_empty(pieces), lambda t: F.lower(t))


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters, kept exactly as written."""
    return _non_empty(F.split(text, WHITE_SPACE_RUN))


def ascii_only(text: Column) -> Column:
    """The text with every non-ASCII character deleted."""
    return F.regexp_replace(text, NON_ASCII, "")
