"""Phrase counts and collocations against counting everything in one dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from sparkyard.llm.phrases import PhraseTrie, collocations, count_phrases


def _count(rows):
    """Phrases of one to three words by language, and the number of words."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                counts[lang or "und"].update(" ".join(found[i : i + size]) for i in range(len(found) - size + 1))
    return counts, words


def _collocations(rows, least, top):
    counts, words = _count(rows)
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if " " in p and a >= least}
        scored = []
        for phrase, a in often.items():
            parts = phrase.split(" ")
            cuts = []
            for k in range(1, len(parts)):
                l, r = f[" ".join(parts[:k])], f[" ".join(parts[k:])]
                cuts.append((10**6 * a * a // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            around = [b for other, b in often.items() if len(other.split(" ")) > len(parts) and f" {phrase} " in f" {other} "]
            if all(100 * b < 50 * a for b in around):
                scored.append((-score, -a, phrase.encode(), phrase, a, l, r))
        for rank, (score, _, _, phrase, a, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase, a, l, r, words[lang], -score))
    return result


def _texts():
    pick = random.Random(3)
    common = ["The", "of", "new", "york", "city", "é", "État", "don't", "x y", "a\x1cb"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n", "\x0b", " ; "]
    texts = ["".join(w + pick.choice(marks) for w in pick.choices(common, range(10, 0, -1), k=pick.randint(0, 300))) for _ in range(80)]
    return texts + [None, "", " \t", "...", "new york city " * 50, texts[0], "w" * 200_000]


def test_collocations_match_a_dictionary(spark):
    rows = [(pick, text) for pick, text in zip(["en", "fr", None, "und"] * 30, _texts())]
    docs = spark.createDataFrame([(t, g, "x", 1) for g, t in rows], "text string, lang string, phrase string, n int")
    found = collocations(docs, top=40).collect()
    assert sorted(tuple(r) for r in found) == sorted(_collocations(rows, 10, 40))


def test_full_tries_are_spilled_and_merged(spark):
    rows = [("en", t) for t in _texts()]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = count_phrases(docs, min_count=1, max_entries=50).collect()
    counts, words = _count(rows)
    assert {r.phrase: r.a for r in found if r.phrase is not None} == counts["en"]
    assert sum(r.a for r in found if r.phrase is None) == words["en"]


def test_a_long_text_is_counted_in_parts(spark, monkeypatch):
    text = "one two three four five six seven. " * 40
    docs = spark.createDataFrame([("en", text)], "lang string, text string").repartition(1)
    monkeypatch.setattr("sparkyard.llm.phrases._WORDS_AT_ONCE", 11)
    from sparkyard.llm.phrases import _Counts

    # Tasks run in other processes, so the parts are checked here.
    counts = _Counts(3)
    for _ in counts.add("en", text.encode()):
        pass
    total = sum(batch.column("words").to_pylist()[i] for batch in counts.spill(4) for i in range(batch.num_rows))
    assert total == 280
    assert {r.phrase: r.a for r in count_phrases(docs).collect() if r.phrase} == {p: n for p, n in _count([("en", text)])[0]["en"].items() if n >= 10}


def test_containers_burst():
    import numpy as np

    pick = random.Random(1)
    phrases = [pick.choice((1, 2, 70)) << 42 | pick.randrange(30) << 21 | pick.randrange(30) for _ in range(20_000)]
    trie = PhraseTrie(burst=100)
    for at in range(0, len(phrases), 1000):
        trie.add(np.sort(np.array(phrases[at : at + 1000])))
    assert dict(zip(*(side.tolist() for side in trie.runs()))) == Counter(phrases)


def test_no_documents(no_docs):
    assert collocations(no_docs).collect() == []
