"""Secrets in text: stated formats, and strings that follow a learned credential grammar.

The stated formats come first: assignments to a secret's name, access keys and
long hexadecimal strings.  What they find is labelled by its format and serves
as examples from which a probabilistic automaton is inferred per format.  Every
other string of the same letters and least length is then scored by the automata;
those as likely as real examples, and far likelier than as ordinary text, are
added to the findings.
"""

from __future__ import annotations

import heapq
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkyard.llm.grammar import Automaton
from sparkyard.llm.tokens import keep_in_worker, utf8_texts
from sparkyard.session import cut_lineage

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Credentials of the stated formats have these letters and at least this length.
LEAST_LENGTH = 8
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{LEAST_LENGTH},}}")
# A name that a value is assigned to; signs that fill up a value's end assign nothing.
_NAME = re.compile(r"[A-Za-z0-9_.-]+=(?=[^=])")
_BETWEEN_DOTS = re.compile(r"[^.]+")

# Stated formats in the order of their findings; a learned one comes last.
KINDS = ("assign", "access", "hex")
LEARNED = "format"
# Strings of ordinary text, to compare with.
ORDINARY = "ordinary"
# A credential must be so much likelier than ordinary text, of which there is far more.
_RARITY = math.log(1000)
# Examples per format from which its automaton is inferred.
EXAMPLES = 400

# The longest credential to learn from; longer ones are found all the same.
LONGEST_EXAMPLE = 256

# Strings whose scores a Python worker remembers, and the longest of them.
_REMEMBERED, _REMEMBERED_LENGTH = 200_000, 100

_SPANS = "spans array<struct<kind:string,start:int,end:int,value:string>>"


def stated_spans(text: str) -> Iterator[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of the stated formats; positions count code points.

    ``value`` is the credential itself, without the name it is assigned to.
    """
    if ":" in text or "=" in text:
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= LEAST_LENGTH:
                yield "assign", m.start(), m.end(), m[2]
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if len(m[0]) >= 16:
                yield "access", m.start(), m.end(), m[0]
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end(), m[0]


def _readings(run: str) -> Iterator[list[tuple[int, int]]]:
    """Where credentials may stand in a run of their letters, the likeliest reading first.

    That is all of it after a name and ``=``, less the dots at its end; with dots,
    also that with those at its end, or each part between dots.
    """
    name = _NAME.match(run)
    start = name.end() if name else 0
    yield [(start, len(run.rstrip(".")))]
    if "." in run:
        yield [(start, len(run))]
        yield [m.span() for m in _BETWEEN_DOTS.finditer(run, start)]


def _finder(formats: list[tuple[Automaton, float]], ordinary: Automaton | None) -> Callable[[str], tuple]:
    """Gives the places in a run of credential letters that are as likely as real credentials."""

    def likely(value: str) -> bool:
        score = max((automaton.score(value) for automaton, least in formats if automaton.score(value) >= least), default=None)
        return score is not None and (ordinary is None or (score - ordinary.score(value)) * len(value) >= _RARITY)

    def find(run: str) -> tuple:
        for places in _readings(run):
            found = tuple((a, b) for a, b in places if b - a >= LEAST_LENGTH and likely(run[a:b]))
            if found:
                return found
        return ()

    remembered = lru_cache(_REMEMBERED)(find)
    return lambda run: remembered(run) if len(run) <= _REMEMBERED_LENGTH else find(run)


def _text_spans(text: str, find: Callable[[str], tuple]) -> list[dict]:
    """The stated findings and the learned ones that overlap none of them, by start and kind."""
    found = list(stated_spans(text))
    taken = sorted((start, end) for _, start, end, _ in found)
    # Both come in order: the stated findings that end before a candidate are done with.
    at = reached = 0
    for m in CANDIDATE.finditer(text):
        for a, b in find(m[0]):
            start, end = m.start() + a, m.start() + b
            while at < len(taken) and taken[at][0] < end:
                reached = max(reached, taken[at][1])
                at += 1
            if reached <= start:
                found.append((LEARNED, start, end, text[start:end]))
    found.sort(key=lambda s: (s[1], (*KINDS, LEARNED).index(s[0])))
    return [dict(zip(("kind", "start", "end", "value"), span)) for span in found]


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", with_rows: bool = False, least_examples: int = 20) -> DataFrame:
    """``(doc_id, spans)``: one row per row of ``docs``; ``with_rows`` adds the row itself as ``row``.

    A span has ``kind``, ``start``, ``end`` (exclusive) and ``value``; spans are
    in order of start, then kind.  Null and empty texts have none.  Null and
    repeated ids give a row each.  A stated format is learned from
    ``least_examples`` distinct credentials on; with fewer, only what has the stated
    format itself is found.  So many strings of ordinary text are needed as well
    to compare candidates with it.
    """
    whole = F.struct(*[docs[c].cast("string").alias(c) if c == text else docs[c] for c in docs.columns] if with_rows else [docs[text].cast("string").alias(text)])
    rows = docs.select(docs[doc_id].alias("doc_id"), whole.alias("row"))
    beside = ["doc_id", "row"] if with_rows else ["doc_id"]
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL(_SPANS), *[rows.schema[c] for c in beside[1:]]])

    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(_example_values(docs, text), least_examples=least_examples))
    key = uuid.uuid4().hex

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = keep_in_worker(key, lambda: _finder(*formats.value))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
        for batch in batches:
            spans = [_text_spans(t.decode("utf-8", "replace"), find) for t in utf8_texts(batch.column("row").field(text))]
            columns = dict(zip(beside, map(batch.column, beside))) | {"spans": pa.array(spans, kind)}
            yield pa.RecordBatch.from_arrays([columns[c] for c in schema.names], names=schema.names)

    return rows.mapInArrow(scan, schema)


def _example_values(docs: DataFrame, text: str) -> DataFrame:
    """``(kind, value)`` of the stated findings in all texts, and a string of ordinary text from some."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary: list[tuple[int, str]] = []
        for batch in batches:
            found = []
            for content in utf8_texts(batch.column("text")):
                body = content.decode("utf-8", "replace")
                stated = list(stated_spans(body))
                found += [(kind, value) for kind, _, _, value in stated if len(value) <= LONGEST_EXAMPLE]
                # The texts with the smallest hashes give a string each.
                rank = zlib.crc32(content)
                if not stated and (len(ordinary) < 2 * EXAMPLES or -rank > ordinary[0][0]):
                    runs = [run for run in CANDIDATE.findall(body) if len(run) <= LONGEST_EXAMPLE]
                    if runs:
                        (heapq.heappush if len(ordinary) < 2 * EXAMPLES else heapq.heapreplace)(ordinary, (-rank, runs[rank % len(runs)]))
            yield examples(found)
        yield examples([(ORDINARY, value) for _, value in ordinary])

    def examples(found: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], names=["kind", "value"])

    texts = docs.select(docs[text].cast("string").alias("text"))
    return cut_lineage(texts.mapInArrow(scan, "kind string, value string"), "secret-examples")


def learn_formats(values: DataFrame, examples: int = EXAMPLES, least_examples: int = 20) -> tuple[list[tuple[Automaton, float]], Automaton | None]:
    """An automaton per stated format with the least score of a likely credential, and one of ordinary text.

    ``values`` has ``kind`` and ``value``.  Each automaton is inferred
    from up to ``examples`` distinct values of at most ``LONGEST_EXAMPLE`` letters, those with the smallest hashes, and
    ordinary text from twice as many.  The threshold is what 99 of 100 further examples reach.
    """
    learned = []
    ordinary = None
    for kind in (*KINDS, ORDINARY):
        distinct = values.where(F.col("kind") == kind).distinct()
        sample = [r["value"] for r in distinct.orderBy(F.xxhash64("value"), "value").limit(2 * examples).collect()]
        if len(sample) < least_examples:
            continue
        if kind == ORDINARY:
            ordinary = Automaton(sample)
        else:
            automaton = Automaton(sample[::2])
            scores = sorted(automaton.score(v) for v in sample[1::2])
            learned.append((automaton, scores[len(scores) // 100]))
    return learned, ordinary


def redact(found: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The rows in ``found`` with each secret in ``text`` replaced by ``mask``.

    ``found`` is from :func:`find_secrets` with ``with_rows``, so no text is
    shuffled.  Only the credential is masked where it was found, not the name it
    is assigned to nor equal strings elsewhere; overlapping ones get one mask.
    """

    @F.udf("string", useArrow=True)
    def masked(body, places):
        if body is None:
            return None
        body, parts, at = body.decode("utf-8", "replace"), [], 0
        for start, end in places:
            if start >= at:
                parts += [body[at:start], mask]
            at = max(at, end)
        return "".join([*parts, body[at:]])

    # A credential ends where its span ends.
    places = F.array_sort(F.transform("spans", lambda s: F.array(s["end"] - F.char_length(s["value"]), s["end"])))
    body = F.col("row").getField(text)
    # Texts without secrets are not handed over.
    changed = F.coalesce(masked(F.when(F.size("spans") > 0, body.cast("binary")), places), body)
    columns = found.schema["row"].dataType.names
    return found.select(*[changed.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in columns])
