"""Language identification by fusing evidence in Bayes' rule.

* The text: letter trigrams of its words under each language, learned from
  labelled texts.
* What the page declares: its markup language and the suffix of its address.
  How far either can be trusted is counted over the collection.
* The host: which languages its other pages are in.  A host with few pages
  leans on its domain, and a domain with few on the whole collection.

The counts are grouped aggregations of what the texts alone say.  Evidence that
a row lacks has no weight.
"""

from __future__ import annotations

import math
import re
import struct
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkyard.llm.tokens import ChunkMemory, keep_in_worker, utf8_texts
from sparkyard.session import cut_lineage

# Labelled texts to learn each language from, about, if it has more.
TEXTS_PER_LANGUAGE = 2_000
# Words are not independent: a text counts as no more than this many.
_EFFECTIVE_WORDS = 20
# Rows that a level of the host hierarchy must have to outweigh the level above.
_PRIOR_ROWS = 5.0

# Letters of alphabets in a row, or one letter of the large scripts from U+2E80 on (Han, kana, Hangul).
_LETTERS = re.compile(r"[^\W\d_\u2e80-\U0010ffff]+|(?![\W\d_])[\u2e80-\U0010ffff]").findall
_MARKUP = re.compile(rb"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;")


def _distinct_words(text: bytes) -> set[str]:
    """What stands between white space in a text, less its markup."""
    if b"<" in text:
        text = _MARKUP.sub(b" ", text)
    return set(text.decode("utf-8", "replace").split())


def word_trigrams(word: str) -> list[str]:
    """Three letters in a row, of any alphabet; ``^`` and ``$`` stand for the edges.

    A letter of a large script says as much as three of an alphabet and stands
    alone, which also bounds how many different ones there are.
    """
    found = []
    for part in _LETTERS(word.lower()):
        if part >= "\u2e80":
            found.append(part)
        else:
            marked = f"^^{part}$"
            found += [marked[i : i + 3] for i in range(len(part) + 1)]
    return found


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, dict[str, float]]:
    """Log-probabilities of letter trigrams by language, from rows of ``text`` and ``lang``.

    Every language is learned from about ``texts_per_language`` of its distinct
    texts, chosen by their hashes, or from all if it has fewer.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    ranked = usable.select("lang", "text", F.xxhash64("text").alias("rank"))
    sizes = ranked.select("lang", "rank").distinct().groupBy("lang").count()
    # The rank below which about so many texts of the language lie; one row a language.
    limits = sizes.select(F.col("lang").alias("_lang"), F.ceil(F.least(F.lit(1.0), texts_per_language / F.col("count")) * (1 << 20)).alias("_limit"))
    chosen = ranked.join(F.broadcast(limits), (F.col("lang") == F.col("_lang")) & (F.pmod("rank", F.lit(1 << 20)) < F.col("_limit")))
    sample = chosen.dropDuplicates(["lang", "rank"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), utf8_texts(batch.column("text"))):
                words[lang].update(_distinct_words(text))
        trigrams: dict[str, Counter] = defaultdict(Counter)
        for lang, seen in words.items():
            for word, n in seen.items():
                for trigram in word_trigrams(word):
                    trigrams[lang][trigram] += n
        rows = [(lang, trigram, n) for lang, seen in trigrams.items() for trigram, n in seen.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("lang", "trigram", "n"), row)) for row in rows],
            schema=pa.schema([("lang", pa.string()), ("trigram", pa.string()), ("n", pa.int64())]),
        )

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, trigram string, n bigint")
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, trigram, n in counted.groupBy("lang", "trigram").agg(F.sum("n")).collect():
        counts[lang][trigram] = n
    kinds = len(set().union(*counts.values())) + 1 if counts else 1
    return {
        lang: {"": -math.log(seen.total() + kinds), **{t: math.log((n + 1) / (seen.total() + kinds)) for t, n in seen.items()}}
        for lang, seen in sorted(counts.items())
    }


def _text_evidence(rows: DataFrame, model: dict[str, dict[str, float]], languages: Sequence[str]) -> DataFrame:
    """``rows`` with one log-likelihood per language, and ``n_words``, in place of ``text``."""
    others = [c for c in rows.columns if c != "text"]
    shared = rows.sparkSession.sparkContext.broadcast([model[lang] for lang in languages])
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)
    schema += ", n_words int, likelihoods array<double>"

    key = uuid.uuid4().hex

    def remembered() -> ChunkMemory:
        models = shared.value
        packed = f"<{len(models)}f"

        # A trigram that no language has says nothing; a word of such trigrams only does not count.
        known = {t: tuple(m.get(t, m[""]) for m in models) for t in set().union(*models)}

        def likelihoods(words: list[str]) -> list[bytes]:
            found = []
            for word in words:
                chances = [known[t] for t in word_trigrams(word) if t in known]
                found.append(struct.pack(packed, *map(sum, zip(*chances))) if chances else b"")
            return found

        return ChunkMemory(likelihoods, size=100_000)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        memory = keep_in_worker(key, remembered)
        n_languages = len(languages)
        for batch in batches:
            counts, values = [], []
            for text in utf8_texts(batch.column("text")):
                words = list(_distinct_words(text))
                by_word = np.frombuffer(b"".join(memory.values(words)), "<f4").reshape(-1, n_languages)
                n = len(by_word)
                counts.append(n)
                values.append((by_word.sum(axis=0, dtype=float) * min(1.0, _EFFECTIVE_WORDS / n) if n else np.zeros(n_languages)).tolist())
            columns = [*(batch.column(c) for c in others), pa.array(counts, pa.int32()), pa.array(values, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "n_words", "likelihoods"])

    return rows.select(*others, "text").mapInArrow(weigh, schema)


def _normalised(scores: list[Column]) -> list[Column]:
    """Probabilities from log scores."""
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    total = sum((F.exp(s - top) for s in scores), F.lit(0.0))
    return [F.exp(s - top) / total for s in scores]


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    declared: str | None = None,
    host: str | None = None,
    min_confidence: float = 0.5,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> DataFrame:
    """``(*keys, language, confidence, accepted, digest)``: one row per row of ``docs``.

    ``digest`` is the SHA-256 of the text.  ``labelled`` has ``text`` and
    ``lang``; about ``texts_per_language`` texts of each language are used.  ``declared`` and ``host`` name optional columns with a language
    tag and a host name.  A row is accepted if it has words and its language
    reaches ``min_confidence``.  Null and empty texts have no words, nor have
    texts in a script that no labelled text uses: they are not accepted and have
    no language.  Null and repeated keys give a row each.
    Without labelled texts no row has a language.
    """
    key_columns = [docs[k] for k in keys]
    digest = F.sha2(F.coalesce(docs[text].cast("string"), F.lit("")), 256).alias("digest")
    model = learn_languages(labelled, texts_per_language)
    if not model:
        return docs.select(*key_columns, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"), digest)
    languages = list(model)

    def optional(name: str | None) -> Column:
        return F.lower(docs[name].cast("string")) if name else F.lit(None).cast("string")

    labels = F.split(optional(host), r"\.")
    domain = F.when(F.size(labels) > 1, F.array_join(F.slice(labels, F.size(labels) - 1, F.lit(2)), "."))
    rows = docs.select(
        *[k.alias(f"_k{i}") for i, k in enumerate(key_columns)],
        F.regexp_extract(optional(declared), r"^\s*([a-z]{2,3})\b", 1).alias("_tag"),
        F.when(F.size(labels) > 1, F.get(labels, F.size(labels) - 1)).alias("_suffix"),
        domain.alias("_domain"),
        optional(host).alias("_host"),
        digest.alias("_digest"),
        docs[text].cast("string").alias("text"),
    )
    weighed = _text_evidence(rows, model, languages)
    said = _normalised([F.col("likelihoods")[i] for i in range(len(languages))])
    by_text = cut_lineage(weighed.select("*", *[p.alias(f"_p{i}") for i, p in enumerate(said)]), "text-evidence")
    spoken = by_text.where("n_words > 0")
    sums = [F.sum(f"_p{i}").alias(f"_c{i}") for i in range(len(languages))]
    overall = spoken.agg(*sums).first()
    all_rows = sum(overall[i] or 0.0 for i in range(len(languages)))
    share = [((overall[i] or 0.0) + 1) / (all_rows + len(languages)) for i in range(len(languages))]

    # Rows that lack a level meet no counts; spread by their digest, they do not all go to one task.
    nothing = F.concat(F.lit("\0"), F.substring("_digest", 1, 3))
    fused = by_text
    scores = [F.col("likelihoods")[i] for i in range(len(languages))]

    def counted(level: str) -> list[Column]:
        """Other rows' language counts at a level of the row; zero where it has no such level."""
        nonlocal fused
        counts = spoken.where(F.col(level).isNotNull() & (F.col(level) != "")).groupBy(F.col(level).alias(f"{level}_key"))
        counts = counts.agg(*[F.sum(f"_p{i}").alias(f"{level}{i}") for i in range(len(languages))])
        fused = fused.join(counts, F.coalesce(F.nullif(F.col(level), F.lit("")), nothing) == F.col(f"{level}_key"), "left")
        own = [F.when(F.col("n_words") > 0, F.col(f"_p{i}")).otherwise(0.0) for i in range(len(languages))]
        return [F.coalesce(F.greatest(F.col(f"{level}{i}") - own[i], F.lit(0.0)), F.lit(0.0)) for i in range(len(languages))]

    # A declared value speaks for a language as often as it stands on texts of it.
    for level in ("_tag", "_suffix"):
        counts = counted(level)
        total = sum(counts[1:], counts[0])
        scores = [s + F.log((c + share[i]) / (total + 1.0) / share[i]) for i, (s, c) in enumerate(zip(scores, counts))]
    prior: list = [F.lit(p) for p in share]
    for level in ("_domain", "_host"):
        counts = counted(level)
        total = sum(counts[1:], counts[0])
        prior = [(c + _PRIOR_ROWS * p) / (total + _PRIOR_ROWS) for c, p in zip(counts, prior)]
    chances = _normalised([s + F.log(p) for s, p in zip(scores, prior)])
    best = F.array_max(F.array(*[F.struct(p.alias("p"), F.lit(lang).alias("lang")) for p, lang in zip(chances, languages)]))
    found = fused.select(*[F.col(f"_k{i}").alias(k) for i, k in enumerate(keys)], "n_words", best.alias("best"), F.col("_digest").alias("digest"))
    has_words = F.col("n_words") > 0
    return found.select(
        *keys,
        F.when(has_words, F.col("best.lang")).alias("language"),
        F.when(has_words, F.col("best.p")).otherwise(0.0).alias("confidence"),
        (has_words & (F.col("best.p") >= min_confidence)).alias("accepted"),
        "digest",
    )


def keep_accepted(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that were accepted, told apart by id and text."""
    judged = found.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(F.max("accepted").alias("_any"))
    # Written first, so that Spark knows how few they are before it plans the join with the texts.
    refused = cut_lineage(judged.where(~F.col("_any")).drop("_any"), "refused")
    same = docs[doc_id].eqNullSafe(refused["_id"]) & (F.sha2(F.coalesce(docs[text].cast("string"), F.lit("")), 256) == refused["_digest"])
    return docs.join(refused, same, "left_anti")
