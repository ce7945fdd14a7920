"""Counting all phrases of a collection, and the collocations among them.

Every task counts phrases of up to three words in a trie over word ids.  The
trie is shallow: its leaves are hash containers that hold whole phrases, and a
container that outgrows its limit bursts into one container for each longer
prefix.  A trie that is full is spilled subtree by subtree as sorted runs, one
for each prefix partition.  Spark brings the runs of a partition together, where
they are merged, so no process ever holds the phrases of the collection.

Phrases that are too rare go at the merge.  The parts of a frequent phrase are
at least as frequent as the phrase, so what is left is enough for the scores.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.llm.tokens import utf8_texts
from sparkyard.operators.ranking import top_k_per_group
from sparkyard.session import cut_lineage

LONGEST = 3
_ID_BITS = 21
_ID = (1 << _ID_BITS) - 1
# What leads to a container, as the bits of a phrase left out: 64 first words, one first word, two words.
_PREFIXES = (2 * _ID_BITS + 6, 2 * _ID_BITS, _ID_BITS)
# Words counted at once, and text after which a trie is spilled even if few phrases are new.
_WORDS_AT_ONCE = 1 << 19
_TEXT_BYTES = 1 << 25
# Text whose phrases make up one prefix partition.
_PARTITION_BYTES = 1 << 22


class PhraseTrie:
    """How often each phrase was added; a phrase is its word ids, 21 bits each, 0 for no word."""

    def __init__(self, burst: int = 4096):
        self._burst = burst
        self._root: dict = {}
        self.entries = 0

    def add(self, phrases: np.ndarray) -> None:
        """Count ``phrases``, given in ascending order."""
        self._add(self._root, 0, phrases)

    def _add(self, node: dict, level: int, phrases: np.ndarray) -> None:
        for prefix, part in _by_prefix(phrases, _PREFIXES[level]):
            child = node.get(prefix)
            if child is None:
                child = node[prefix] = Counter()
            if type(child) is dict:
                self._add(child, level + 1, part)
                continue
            before = len(child)
            child.update(part.tolist())
            self.entries += len(child) - before
            if len(child) > self._burst and level + 1 < len(_PREFIXES):
                held = np.sort(np.fromiter(child, np.int64, len(child)))
                node[prefix] = {
                    longer: Counter({phrase: child[phrase] for phrase in rest.tolist()})
                    for longer, rest in _by_prefix(held, _PREFIXES[level + 1])
                }

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases and their counts, subtree by subtree."""
        containers = list(_containers(self._root))
        phrases = np.fromiter(chain.from_iterable(containers), np.int64, self.entries)
        counts = np.fromiter(chain.from_iterable(c.values() for c in containers), np.int64, self.entries)
        return phrases, counts


def _by_prefix(phrases: np.ndarray, shift: int) -> Iterator[tuple[int, np.ndarray]]:
    for prefix, start, length in _stretches(phrases >> shift):
        yield prefix, phrases[start : start + length]


def _containers(node: dict) -> Iterator[Counter]:
    for child in node.values():
        if type(child) is dict:
            yield from _containers(child)
        else:
            yield child


def _separators() -> bytes:
    """A byte table: A-Z in lower case, tabs as blanks, what ends a piece as 255, which no UTF-8 text has."""
    table = bytearray(bytes(range(256)).lower())
    table[0x09] = 0x20
    for byte in b".,;:!?\x0a\x0b\x0c\x0d":
        table[byte] = 0xFF
    return bytes(table)


_TABLE, _BREAK = _separators(), b"\xff"
_BLANK = pa.scalar(b" ", pa.large_binary())


class _Counts:
    """The phrases counted since the last spill: a trie for each language, under one list of words."""

    def __init__(self, max_words: int):
        self._max_words = max_words
        self._ids: defaultdict[bytes, int] = defaultdict()
        self._ids.default_factory = self._ids.__len__
        self._ids[_BREAK]
        self._tries: defaultdict[str, PhraseTrie] = defaultdict(PhraseTrie)
        self._pending: defaultdict[str, list] = defaultdict(list)
        self._waiting = self._bytes = 0

    def add(self, lang: str, text: bytes) -> Iterator[bool]:
        """Count a text part by part, yielding whether it is time to spill."""
        words = text.translate(_TABLE).replace(_BREAK, b" \xff ").split()
        ahead = self._max_words - 1
        for at in range(0, len(words), _WORDS_AT_ONCE):
            # Phrases begin in this part; the words after it only complete them.
            part = words[at : at + _WORDS_AT_ONCE + ahead]
            ids = np.zeros(len(part) + ahead, np.int64)
            ids[: len(part)] = np.fromiter(map(self._ids.__getitem__, part), np.int64, len(part))
            begins = np.arange(len(ids)) < min(_WORDS_AT_ONCE, len(words) - at)
            self._pending[lang].append((ids, begins))
            self._waiting += len(ids)
            self._bytes += sum(map(len, part))
            if self._waiting >= _WORDS_AT_ONCE:
                self._count_pending()
            yield self._bytes > _TEXT_BYTES

    def _count_pending(self) -> None:
        for lang, parts in self._pending.items():
            ids, begins = (np.concatenate(side) for side in zip(*parts))
            phrase, found = np.zeros(len(ids), np.int64), []
            for length in range(self._max_words):
                word = ids[length:]
                begins = begins[: len(word)] & (word > 0)
                phrase = phrase[: len(word)] | word << (LONGEST - 1 - length) * _ID_BITS
                found.append(phrase[begins])
            self._tries[lang].add(np.sort(np.concatenate(found)))
        self._pending.clear()
        self._waiting = 0

    def entries(self) -> int:
        return max(sum(trie.entries for trie in self._tries.values()), len(self._ids))

    def spill(self, partitions: int) -> Iterator[pa.RecordBatch]:
        """Sorted runs for each language and prefix partition."""
        self._count_pending()
        words = pa.array(self._ids, pa.large_binary())
        hashes = np.fromiter(map(crc32, self._ids), np.int64, len(words))
        hashes[0] = 0
        for lang, trie in self._tries.items():
            phrases, counts = trie.runs()
            first, second, third = phrases >> 2 * _ID_BITS, phrases >> _ID_BITS & _ID, phrases & _ID
            partition = (hashes[first] + 31 * hashes[second]) % partitions
            order = np.lexsort((phrases, partition))
            columns = [words.take(pa.array(ids[order], mask=ids[order] == 0)) for ids in (first, second, third)]
            run = pa.record_batch([pc.binary_join_element_wise(*columns, _BLANK, null_handling="skip"), pa.array(counts[order])], ["phrase", "n"])
            partition, single = partition[order], np.where(second == 0, counts, 0)[order]
            rows = [(p, single[at : at + n].sum(), _packed(run.slice(at, n))) for p, at, n in _stretches(partition)]
            if rows:
                numbers, totals, runs = zip(*rows)
                yield pa.record_batch(
                    [pa.array(numbers, pa.int64()), pa.array([lang] * len(rows)), pa.array(totals, pa.int64()), pa.array(runs, pa.binary())],
                    ["partition", "lang", "words", "run"],
                )


def _stretches(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(value, start, length)`` of each stretch of equal values."""
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))[: len(values)]
    return zip(values[starts].tolist(), starts.tolist(), np.diff([*starts, len(values)]).tolist())


def _packed(run: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, run.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(run)
    return sink.getvalue().to_pybytes()


def _merge(rows: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Phrases counted at least ``min_count`` times over all runs; rows come sorted by partition and language.

    Each partition also gives the number of its words, in a row without a phrase.
    """
    here, runs, words = None, [], 0
    columns = ("partition", "lang", "words", "run")
    for row in chain((dict(zip(columns, row)) for batch in rows for row in zip(*map(batch.column, columns))), [None]):
        key = row and (row["partition"].as_py(), row["lang"].as_py())
        if here and here != key:
            merged = pa.concat_tables(runs).group_by("phrase").aggregate([("n", "sum")])
            kept = merged.filter(pc.greater_equal(merged["n_sum"], min_count)).combine_chunks()
            phrases = pa.concat_arrays([*kept["phrase"].chunks, pa.nulls(1, pa.large_binary())]).cast(pa.large_string()).cast(pa.string())
            counts = pa.concat_arrays([*kept["n_sum"].chunks, pa.array([words], pa.int64())])
            yield pa.record_batch([pa.array([here[1]] * len(counts)), phrases, counts], ["lang", "phrase", "a"])
            runs, words = [], 0
        if row:
            here = key
            runs.append(pa.ipc.open_stream(row["run"].as_buffer()).read_all())
            words += row["words"].as_py()


def count_phrases(
    docs: DataFrame, min_count: int = 10, max_words: int = LONGEST, max_entries: int = 1_000_000, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """``(lang, phrase, a)``: phrases of up to ``max_words`` words that occur ``a >= min_count`` times.

    A-Z are lower-cased.  The marks ``. , ; : ! ?`` and line ends separate
    pieces, blanks and tabs separate words, and a phrase lies within a piece.
    Rows without a phrase hold parts of the language's number of words.  A task
    keeps at most about ``max_entries`` phrases in memory.
    """
    if not 1 <= max_words <= LONGEST:
        raise ValueError(f"phrases have 1 to {LONGEST} words")
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), docs[text].cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // _PARTITION_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(max_words)
        for batch in batches:
            for language, value in zip(batch.column("lang"), utf8_texts(batch.column("text"))):
                for full in counts.add(language.as_py(), value):
                    if full or counts.entries() > max_entries:
                        yield from counts.spill(partitions)
                        counts = _Counts(max_words)
        yield from counts.spill(partitions)

    runs = rows.mapInArrow(count, "partition bigint, lang string, words bigint, run binary")
    # Each task merges some partitions, one after the other.
    together = runs.repartition(-(-partitions // 4), "partition").sortWithinPartitions("partition", "lang")
    return together.mapInArrow(lambda batches: _merge(batches, min_count), "lang string, phrase string, a bigint")


def collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = LONGEST,
    contained_percent: int = 50,
    top: int = 2000,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases whose words belong together.

    A phrase that occurs ``a`` times is cut into two parts that occur ``l`` and
    ``r`` times; its score is ``floor(10^6 a a / (l r))`` at the cut where that is
    lowest, the first one if several are.  A phrase is dropped if it mostly
    occurs inside one longer phrase: in ``contained_percent`` of its occurrences
    or more.  ``n`` is the number of words in the language.

    Null and empty texts have no phrases; a null language is ``und``; repeated
    rows count each time; an empty table gives no rows; other columns are not read.
    """
    counted = cut_lineage(count_phrases(docs, min_count, max_words, lang=lang, text=text), "phrases")
    totals = counted.where("phrase IS NULL").groupBy("lang").agg(F.sum("a").alias("n"))
    known = counted.where("phrase IS NOT NULL")
    candidates = known.withColumn("size", F.size(F.split("phrase", " "))).where("size > 1")

    def part(name: str, count: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - size)").alias("rest"),
    )
    counts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    a, l, r = (F.col(c).cast("decimal(14,0)") for c in "alr")
    exact = counts.withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * a * a).withColumn("under", l * r)
    scored = exact.withColumn("score", F.expr("over div under"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.array_distinct(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    around = candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("outer"))
    strongest = around.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    free = weakest.join(strongest, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (100 * F.col("outer") < contained_percent * F.col("a"))
    )
    flat = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_k_per_group(flat, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
