"""Secrets, toxicity, archives, languages and quality rules on made-up texts."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkyard.llm.credentials import find_secrets, redact
from sparkyard.llm.deobfuscate import Restorer, letter_trigrams, spaced_words
from sparkyard.llm.grammar import Automaton
from sparkyard.llm.language import identify_languages, keep_accepted
from sparkyard.llm.quality import RULES, ablation, measure, passes, rule_ledger
from sparkyard.llm.toxicity import score_toxicity
from sparkyard.llm.warc import captures, parse_records, read_records, write_archives


def _hex(pick, n):
    return "".join(pick.choices("0123456789abcdef", k=n))


def test_secrets_of_a_learned_format(spark):
    # Credentials invented for this test.
    pick = random.Random(3)
    texts = [f"the password={_hex(pick, 18)} ends" for _ in range(120)]
    texts += [f"say {_hex(pick, 18)} aloud", "a long-hyphenated-word-2 here", "Secret = 'short'", None, "", f"é {_hex(pick, 40)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(docs).collect()}
    assert all(found[i] == [("assign", 4, 31)] for i in range(120))
    assert found[120] == [("format", 4, 22)]
    assert found[121] == found[122] == found[123] == found[124] == []
    assert found[125] == [("hex", 2, 42)]
    masked = {r.doc_id: r.text for r in redact(find_secrets(docs, with_rows=True)).collect()}
    assert masked[0] == "the password=[secret] ends" and masked[120] == "say [secret] aloud"
    assert len(masked) == len(texts) and masked[123] is None and masked[122] == texts[122]


def test_bare_copies_of_short_secrets(spark):
    # Credentials invented for this test: short ones, some with dots, some without a digit.
    pick = random.Random(8)
    values = ["".join(pick.choices("qxzjkv", k=5)) + "." + "".join(pick.choices("qxzjkv79", k=5)) for _ in range(200)]
    texts = [f"the password={v} ends" for v in values]
    texts += [f"say {values[0]} aloud", f"auth={values[1]}", f"It is {values[2]}.", "ordinary sentences mention documentation, e.g. example.org"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [s.value for s in r.spans] for r in find_secrets(docs).where("doc_id >= 200").collect()}
    assert found == {200: [values[0]], 201: [values[1]], 202: [values[2]], 203: []}
    assert find_secrets(docs, least_examples=201).where("doc_id >= 200 and size(spans) > 0").count() == 0


def test_only_the_secret_itself_is_masked(spark):
    # Made up for this test; the last value is found by two formats.
    both = "0123456789abcdef" * 2
    texts = ["password: required é is required, see requirements", "token: document the documentation", f"é token={both}XY, {both}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    masked = {r.doc_id: r.text for r in redact(find_secrets(docs, with_rows=True)).collect()}
    assert masked == {
        0: "password: [secret] é is required, see requirements", 1: "token: [secret] the documentation", 2: "é token=[secret], [secret]",
    }


def test_automaton_tells_formats_apart():
    pick = random.Random(1)
    keys = Automaton("KEY" + "".join(pick.choices("ABC123", k=8)) for _ in range(300))
    assert len(keys.states) < 12
    assert keys.score("KEYA1B2C3AB") > keys.score("A1B2C3ABKEY") > keys.score("what else is")


def test_restoring_disguised_words():
    restore = Restorer(letter_trigrams({"idiot": 5, "moron": 5, "stupid": 5, "the": 50, "letter": 9})).restore
    assert [restore(w) for w in ("1d10t", "m0r0n", "idiooot", "$tup1d", "i-d-i-o-t", "The,")] == ["idiot", "moron", "idiot", "stupid", "idiot", "the"]
    assert list(spaced_words("what an i d i o t he is")) == ["idiot"]


def test_toxicity_of_held_out_texts(spark):
    pick = random.Random(5)
    words = ["than", "er", "ouly", "sted", "in", "the", "eaou", "nder", "letter", "of"]
    rows = []
    for i in range(400):
        text = pick.choices(words, k=40)
        toxic = i % 4 == 0
        if toxic:
            text[7] = "idiot" if i < 320 else ("1d10t", "idiooot", "i d i o t")[i % 3]
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 320] + [(5000, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(scores) == 402 and scores[900] == scores[901] < 0.5
    assert all((scores[i] >= 0.7) == bool(y) for i, _, y in rows)
    assert score_toxicity(docs, labels.limit(0)).where("score >= 0.7").count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>één</p>", "<p>één</p>", "", None, "WARC/1.1\r\n\r\n\r\nx: y", "x" * 200_000, "y" * 9_000]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)] + [(9, None, "z")], "page_id bigint, url string, html string")
    write_archives(pages, f"{tmp_path}/archives", file_bytes=16 << 10)
    found = {r.metadata.fields["page-id"]: r for r in captures(read_records(spark, f"{tmp_path}/archives")).collect()}
    assert set(found) == {"0", "1", "2", "3", "4", "5", "6", "9"}
    for i, text in enumerate(html):
        payload, response = (text or "").encode(), found[str(i)].response
        assert response.payload_bytes == len(payload)
        assert response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert response.record_type == ("revisit" if i in (0, 2) else "response")
        assert response.payload == (None if i in (0, 2) else payload)
        assert found[str(i)].request is not None
    assert found["0"].response.refers_to.startswith("urn:page:1:")


def test_archives_keep_every_row(spark, tmp_path):
    rows = [(None, "http://a.example/1", "gone"), (None, "http://a.example/2", "gone"), (7, "http://a.example/7", "x"), (7, "http://a.example/7", "x")]
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{tmp_path}/archives")
    found = captures(read_records(spark, f"{tmp_path}/archives")).collect()
    assert sorted(r.target_uri for r in found) == sorted(url for _, url, _ in rows)
    responses = {r.capture_id for r in found if r.response.record_type == "response"}
    assert len(responses) == 2 and {r.response.refers_to for r in found} == {None, *responses}


def test_archive_files_have_a_greatest_size(spark, tmp_path):
    pages = spark.range(60).selectExpr("id as page_id", "'u' as url", "repeat(chr(65 + id % 26), if(id < 50, 4000, 60000)) || id as html").coalesce(1)
    write_archives(pages, f"{tmp_path}/archives", file_bytes=64 << 10)
    sizes = [sum(r.get("payload_bytes", 0) for r in parse_records(f.read_bytes())) for f in (tmp_path / "archives").glob("part-*")]
    assert sum(sizes) == pages.selectExpr("sum(length(html))").first()[0]
    assert max(sizes) <= 64 << 10 and len(sizes) >= 14


def test_captures_follow_links_either_way(spark):
    kinds = "record_type string, record_id string, concurrent_to string, target_uri string, fields map<string,string>"
    rows = [
        # The response names the request, and metadata names the request too.
        ("request", "q1", None), ("response", "r1", "q1"), ("metadata", "m1", "q1"),
        # Request and metadata name the response; one of them is repeated.
        ("revisit", "r2", None), ("request", "q2", "r2"), ("request", "q2", "r2"), ("metadata", "m2", "r2"),
        # Both name each other; a response alone; a request without a response.
        ("response", "r3", "q3"), ("request", "q3", "r3"), ("response", "r4", "gone"), ("request", "q5", None),
    ]
    records = spark.createDataFrame([(k, i, c, f"u:{i}", {}) for k, i, c in rows], kinds)
    found = {
        (r.capture_id, r.target_uri, r.request and r.request.record_id, r.metadata and r.metadata.record_id) for r in captures(records).collect()
    }
    assert found == {("r1", "u:r1", "q1", "m1"), ("r2", "u:r2", "q2", "m2"), ("r3", "u:r3", "q3", None), ("r4", "u:r4", None, None)}


def test_archive_without_compression():
    block = b"HTTP/1.1 200 OK\r\n\r\nhello"
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    assert [r["payload"] for r in parse_records(record * 2)] == [b"hello"] * 2


@pytest.fixture(scope="module")
def spoken(spark):
    rows = []
    words = {"en": "the thing with other words that they know", "de": "nicht auch schöne wörter für über durch", "fr": "quelle été où leçon déjà aux être"}
    pick = random.Random(2)
    for i in range(300):
        lang = ("en", "de", "fr")[i % 3]
        rows.append((i, " ".join(pick.choices(words[lang].split(), k=12)), lang, f"www.{lang}.example.{lang}"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, host string")


def test_languages(spark, spoken):
    odd = spark.createDataFrame([(900, None, None, None), (901, "12 34 !!", None, "x"), (902, "a", None, "www.de.example.de"), (902, "a", None, "www.de.example.de")], spoken.schema)
    docs = spoken.unionByName(odd)
    found = identify_languages(docs, spoken, host="host")
    got = Counter((r.doc_id, r.language, r.accepted) for r in found.collect())
    assert all(got[r.doc_id, r.lang, True] == 1 for r in spoken.collect())
    assert got[900, None, False] == got[901, None, False] == 1
    # One letter says little; the host's other pages decide.
    assert got[902, "de", True] == 2
    assert keep_accepted(docs, found).count() == 302
    assert identify_languages(docs, spoken.limit(0)).where("accepted").count() == 0


def test_languages_of_other_scripts(spark):
    words = {
        "en": "the thing with other words that they know", "ru": "это было когда они знали другие слова",
        "el": "αυτό ήταν όταν ήξεραν άλλες λέξεις", "zh": "这是 他们 知道 其他 词语 的时候",
    }
    pick = random.Random(4)
    # Every text has a stray Latin word.
    rows = [(i, " ".join([*pick.choices(words[lang].split(), k=9), "web"]), lang) for i in range(50) for lang in words]
    docs = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], "doc_id bigint, text string, lang string")
    found = {r.doc_id: (r.language, r.accepted) for r in identify_languages(docs, docs).collect()}
    assert found == {r.doc_id: (r.lang, True) for r in docs.collect()}
    # No labelled text says which language this script is.
    found = identify_languages(docs.where("lang = 'ru'").withColumn("text", F.replace("text", F.lit("web"), F.lit(""))), docs.where("lang = 'en'"))
    assert found.where("accepted or language is not null").count() == 0


def _plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


def test_quality_ledger(spark, odd_docs, no_docs):
    more = spark.createDataFrame([(500, "a b c\na b c\n\n a b c\n#$"), (501, "x " * 300), (502, "\x0b a")], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    got = Counter(tuple(r) for r in measure(docs).collect())
    assert got == Counter((r.doc_id, *_plain_measures(r.text)) for r in docs.collect())
    ledger = rule_ledger(docs)
    failed = {r.doc_id for r in ledger.where(~passes("base")).collect()}
    assert {500, 501, 502} <= failed
    effects = {r.rule: (r.failing, r.only_this) for r in ablation(ledger, "prose-1").collect()}
    for i, rule in enumerate(RULES):
        bit = 1 << i
        counts = ledger.select(F.sum((F.col("failure_bits").bitwiseAND(F.lit(bit)) != 0).cast("int")), F.sum((F.col("failure_bits") == bit).cast("int"))).first()
        assert effects[rule.name] == tuple(counts)
    assert rule_ledger(no_docs).count() == 0


def test_very_long_words_and_texts_take_seconds():
    # Made-up credentials and disguised text, far longer than real ones.
    from time import process_time

    from sparkyard.llm.credentials import _text_spans

    begun = process_time()
    restored = Restorer(letter_trigrams({"stupid": 9, "idiot": 9})).restore("st0pid1" * 100_000)
    assert len(restored) >= 600_000
    text = " ".join(f"token=abcdefgh{i} zz{i:08d}" for i in range(50_000))
    spans = _text_spans(text, lambda run: ((0, len(run)),))
    assert sum(s["kind"] == "assign" for s in spans) == sum(s["kind"] == "format" for s in spans) == 50_000
    assert process_time() - begun < 60


def test_a_huge_credential_is_found_not_learned(spark):
    # Made-up credentials: one of a million letters among short ones.
    docs = [(i, f"token={'%08x' % (i * 2654435761 % 2**32)}x{i}") for i in range(60)] + [(99, "token=" + "ab1" * 300_000)]
    found = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert all(spans[0].kind == "assign" for spans in found.values()) and len(found[99][0].value) == 900_000


def test_refused_rows_without_an_id_go(spark, spoken):
    docs = spark.createDataFrame([(None, spoken.first().text), (None, "12 34 -- 56"), (None, None)], "doc_id bigint, text string")
    kept = keep_accepted(docs, identify_languages(docs, spoken))
    assert [r.text for r in kept.collect()] == [spoken.first().text]
