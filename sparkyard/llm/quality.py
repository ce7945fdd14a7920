"""Quality rules as a ledger: every rule is measured once, policies are applied afterwards.

The ledger has one row per document with the measurements and one integer of
failure bits, a bit for each rule.  A policy is a named, versioned set of
rules; a document passes if none of the policy's bits is set.  Changing a policy
or asking what a rule costs reads the ledger, not the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """A document fails where the SQL condition is true; the rule's position in ``RULES`` is its bit."""

    name: str
    fails: str


RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
)

# Versions stay as they are; a change of mind is a new version.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "prose-1": tuple(rule.name for rule in RULES),
}


def policy_bits(policy: str) -> int:
    """The failure bits that the policy ``policy`` looks at."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, n: total + n)


def _window_hashes(words: Column) -> Column:
    """A hash for each three words in a row."""
    thirds = F.slice(words, F.lit(3), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(thirds, lambda third, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), third))


def _repeated_words(windows: Column, words: Column) -> Column:
    """How many words stand in windows that occur more than once, given the hash of each window."""

    def starts(placed: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return F.coalesce((other["hash"] == x["hash"]) & (other["words"] == x["words"]), F.lit(False))

        again = F.filter(placed, lambda x, i: same(x, F.get(placed, i - 1)) | same(x, F.get(placed, i + 1)))
        return F.sort_array(F.transform(again, lambda x: x["place"]))

    def covered(at: Column) -> Column:
        # A window covers three words, or as many as there are before the next one starts.
        return _sum(F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3)).cast("bigint")))

    def placed(h: Column, i: Column) -> Column:
        whole = F.concat_ws(" ", F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.struct(h.alias("hash"), whole.alias("words"), i.alias("place"))

    # Most texts have no hash twice, so no window either, and need no sorting.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")).otherwise(
        _let(_let(F.sort_array(F.transform(windows, placed)), starts), covered)
    )


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words)`` per row.

    * words are separated by ASCII white space; ``word_chars`` counts their characters;
    * ``n_lines`` are lines with a word, ``n_dup_lines`` those equal to an earlier line;
    * ``n_repeat_words`` are the words inside three-word windows that occur at
      least twice in the text.

    A null text has no words.
    """
    body = F.coalesce(docs[text].cast("string"), F.lit(""))
    rows = docs.select(docs[doc_id].alias("doc_id"), body.alias("text"))
    trimmed = F.btrim("text", F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE_RUN))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    split = rows.select(
        "doc_id",
        words.alias("words"),
        lines.alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
    )
    return split.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _let(F.col("words"), lambda words: _let(_window_hashes(words), lambda windows: _repeated_words(windows, words))).alias("n_repeat_words"),
    )


def rule_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements of every row and ``failure_bits``, one bit per rule in ``RULES``.

    One row out per row in, also for null or repeated ids; an empty or null
    text has zero measurements and fails ``few_words``; other columns are not read.
    """
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs, doc_id, text).withColumn("failure_bits", total.cast("bigint"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes the policy."""
    return F.col("failure_bits").bitwiseAND(F.lit(policy_bits(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """``(rule, failing, only_this)`` for each rule of a policy.

    ``only_this`` is how many more documents would pass without the rule.
    Rows are first counted by their bits, so this is one small aggregation
    however many documents and rules there are.
    """
    mask = policy_bits(policy)
    patterns = ledger.groupBy(F.col("failure_bits").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*[
        F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit"))
        for i, rule in enumerate(RULES) if rule.name in POLICIES[policy]
    ])
    each = patterns.select("bits", "count", F.explode(rules).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
    )
