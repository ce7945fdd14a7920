"""Toxicity scores of whole texts, on words restored from their disguises.

1. Letter trigrams are counted over the plain words of all texts: the language
   model by which disguised words are restored.
2. From labelled rows, markers are learned: words and letter groups that occur
   in toxic texts far more often than chance allows.
3. A text's evidence is the weight of its strongest marker, so that a long text
   does not add up weak ones.  A logistic curve, fitted on labelled rows that taught no markers, turns it into
   a score from 0 to 1.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.llm.deobfuscate import Restorer, features, letter_trigrams, spaced_words
from sparkyard.llm.tokens import ChunkMemory, keep_in_worker, utf8_texts
from sparkyard.session import cut_lineage

# Labelled rows used at most: those with the smallest hashes of their ids.
LABELLED_ROWS = 20_000
# Twice the log-likelihood ratio from which a feature is a marker; chance gives 25 once in two million.
_SIGNIFICANT = 25.0
# Distinct words a task counts before it turns them into trigrams.
_WORDS_AT_ONCE = 300_000


def language_model(rows: DataFrame) -> dict[str, int]:
    """Letter trigram counts over all texts of ``rows``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = Counter(), Counter()
        for batch in batches:
            for text in utf8_texts(batch.column("text")):
                words.update(text.decode("utf-8", "replace").split())
                if len(words) > _WORDS_AT_ONCE:
                    found.update(letter_trigrams(words))
                    words.clear()
        found.update(letter_trigrams(words))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["trigram", "n"])

    counted = rows.select("text").mapInArrow(count, "trigram string, n bigint")
    return {r["trigram"]: r["n"] for r in counted.groupBy("trigram").agg(F.sum("n").alias("n")).collect()}


def _words(text: bytes) -> list[str]:
    """The distinct words of a text, with those whose letters stand apart."""
    decoded = text.decode("utf-8", "replace")
    return list({*decoded.split(), *spaced_words(decoded)})


def learn_markers(labelled: DataFrame, model) -> dict[str, float]:
    """Weights of the features that mark toxic texts, from rows of ``text`` and ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.value)
        memory = ChunkMemory(lambda words: [features(restorer.restore(w)) for w in words], size=100_000)
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(utf8_texts(batch.column("text")), batch.column("toxic").to_pylist()):
                seen[toxic].update(set().union(*memory.values(_words(text)), {""}))
        names = list(seen[0].keys() | seen[1].keys())
        columns = [pa.array(names, pa.string()), *(pa.array([side[f] for f in names], pa.int64()) for side in seen)]
        yield pa.RecordBatch.from_arrays(columns, names=["feature", "clean", "toxic"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "feature string, clean bigint, toxic bigint")
    # Every text has the empty feature, so its counts are those of all texts.
    summed = cut_lineage(counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "features")
    total = summed.where("feature = ''").first()
    if not total or not total["toxic"] or not total["clean"]:
        return {}
    base = total["toxic"] / (total["toxic"] + total["clean"])
    found = summed.where((F.col("toxic") >= 3) & (F.col("toxic") > 3 * base * (F.col("toxic") + F.col("clean"))) & (F.col("feature") != ""))
    markers = {}
    for name, clean, toxic in found.toLocalIterator():
        share = toxic / (toxic + clean)
        ratio = toxic * math.log(share / base) + (clean * math.log((1 - share) / (1 - base)) if clean else 0.0)
        if 2 * ratio >= _SIGNIFICANT:
            markers[name] = math.log((toxic + 0.5) / (clean + 0.5)) - math.log(base / (1 - base))
    return markers


def _evidence(rows: DataFrame, model, markers: dict[str, float]) -> DataFrame:
    """``rows`` with ``evidence`` in place of ``text``."""
    others = [c for c in rows.columns if c != "text"]
    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others) + ", evidence double"
    shared = rows.sparkSession.sparkContext.broadcast(markers)

    key = uuid.uuid4().hex

    def remembered() -> ChunkMemory:
        restorer, weights = Restorer(model.value), shared.value
        known = frozenset(weights)

        def weight(word: str) -> float:
            found = known.intersection(features(restorer.restore(word)))
            return max(map(weights.__getitem__, found)) if found else 0.0

        return ChunkMemory(lambda words: list(map(weight, words)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = keep_in_worker(key, remembered)
        for batch in batches:
            found = [max(memory.values(_words(t)), default=0.0) for t in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, pa.float64())], names=[*others, "evidence"])

    return rows.select(*others, "text").mapInArrow(weigh, schema)


def _logistic(evidence: list[float], toxic: list[int]) -> tuple[float, float]:
    """Slope and intercept of the score, by Newton's method with a weak prior."""
    import numpy as np

    x = np.column_stack([evidence, np.ones(len(evidence))])
    y, mean, prior = np.array(toxic, float), np.array([1.0, -3.0]), np.array([1.0, 0.1])

    def loss(w) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - y * z).sum() + (prior * (w - mean) ** 2).sum() / 2)

    w = mean.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(prior), x.T @ (p - y) + prior * (w - mean))
        # A full step can overshoot where the classes are far apart.
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 0.0), float(w[1])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", labelled_rows: int = LABELLED_ROWS
) -> DataFrame:
    """``(doc_id, score)``: one row per row of ``docs``, scored on its whole text alone.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of the rows to learn from;
    at most ``labelled_rows`` are used.  Null labels are not.  Null and empty
    texts get the score of a text without evidence; null and repeated ids give a
    row each.  With no toxic or no clean examples nothing is learned and all
    scores are low.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(language_model(rows))
    chosen = (
        labels.where(labels[doc_id].isNotNull() & labels[toxic].isin(0, 1))
        .select(labels[doc_id].alias("_id"), labels[toxic].cast("int").alias("toxic"))
        .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(labelled_rows)
    )
    # Bounded by labelled_rows.
    labelled = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id")
    # Copies would make every word of a copied text look like a marker.
    labelled = cut_lineage(labelled.dropDuplicates(["text"]), "labelled")
    teaches = F.pmod(F.xxhash64(F.lit("markers"), F.col("doc_id")), F.lit(4)) < 3
    markers = learn_markers(labelled.where(teaches), model)
    rest = _evidence(labelled.where(~teaches), model, markers).select("evidence", "toxic").collect()
    slope, start = _logistic([r["evidence"] for r in rest], [r["toxic"] for r in rest])
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.col("evidence") + F.lit(start))))
    return _evidence(rows, model, markers).select("doc_id", score.alias("score"))
