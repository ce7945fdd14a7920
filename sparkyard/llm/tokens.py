"""Token ids of whole documents, from a tokenizer file, inside Spark tasks.

Texts repeat their words far more often than they bring new ones.  A text is
therefore cut at ASCII white space, and the ids of each chunk are remembered
by the Python worker; only chunks not seen lately reach the tokenizer.  This
gives the ids of the whole text for tokenizers whose pre-tokenizer never joins
characters across white space, which the word-level tokenizer used here does
not.  The memory of chunks is bounded and never changes a result.
"""

from __future__ import annotations

import ctypes
import gc
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain, islice

import pyarrow as pa
import regex
from pyspark.sql import SparkSession

MEMORY_CHUNKS = 300_000


class ChunkMemory:
    """Remembers a value per chunk: the chunks of two generations, each of bounded size."""

    def __init__(self, compute: Callable[[list], list], size: int = MEMORY_CHUNKS):
        self._compute, self._size = compute, size
        self._now: dict = {}
        self._before: dict = {}

    def values(self, chunks: Sequence) -> list:
        """The value of every chunk, in order; unknown ones are computed together."""
        found = list(map(self._now.get, chunks))
        if None in found:
            places = [i for i, v in enumerate(found) if v is None]
            missing = {chunks[i] for i in places}
            known = {c: self._before[c] for c in missing if c in self._before}
            new = [c for c in missing if c not in known]
            known.update(zip(new, self._compute(new)))
            if len(self._now) + len(known) > self._size:
                self._before, self._now = self._now, {}
            self._now.update(known)
            for i in places:
                found[i] = known[chunks[i]]
        return found


# What this Python worker keeps from task to task, by key.
_kept: dict[str, object] = {}


def keep_in_worker(key: str, make: Callable[[], object]):
    """What ``make`` gives, made once in each Python worker that Spark uses again.

    Only the latest is kept, and what the one before it took goes back to the
    system first, so that a worker's memory does not grow from job to job;
    ``key`` tells values apart.
    """
    if key not in _kept:
        _kept.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        give_back = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if give_back:
            give_back(0)
        _kept[key] = make()
    return _kept[key]


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8, one at a time; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def read_whole(spark: SparkSession, path: str) -> str:
    """The text of a small file (a tokenizer), from local disk or any store Spark reads."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """The text side of a word-level BPE tokenizer file: normalising, special tokens, splitting.

    ``encode_words`` turns byte-level words into token ids; the caller brings
    it, so the same splitting serves the library's model and a model of one's
    own.  Only files whose words never span white space are accepted: a split
    pattern followed by byte-level letters, without a prefix space.
    """

    def __init__(self, tokenizer_json: str, encode_words: Callable[[list[str]], list[bytes]]):
        settings = json.loads(tokenizer_json)
        steps = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[1]["add_prefix_space"]:
            raise ValueError("only tokenizers that split words by a pattern and keep no spaces are supported")
        normalizer = settings.get("normalizer") or {}
        kinds = {n["type"] for n in normalizer.get("normalizers", [normalizer]) if n}
        self._nfc, self._lower = "NFC" in kinds, "Lowercase" in kinds
        self._find = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._special_lower = [t.lower().encode() for t in self.special]
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._encode_words = encode_words

    def chunks(self, text: bytes) -> list[bytes]:
        """What stands between ASCII white space, with A-Z in lower case if the tokenizer does so anyway.

        Then fewer chunks differ.  Case is kept where a special token may stand.
        """
        if self._lower:
            lower = text.lower()
            if not any(map(lower.__contains__, self._special_lower)):
                text = lower
        return text.split()

    def _plain(self, text: str) -> list[bytes]:
        """Ids of each part of ``text`` between blanks."""
        if self._nfc and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self._lower:
            # Letter by letter: no special form of sigma at the end of a word.
            text = text.replace("\u03a3", "\u03c3").lower()
        found = list(map(self._find, text.split(" ")))
        ids = iter(self._encode_words([word for words in found for word in words]))
        return [next(ids) if len(words) == 1 else b"".join(islice(ids, len(words))) for words in found]

    def _with_special(self, text: str) -> bytes:
        parts = self._cut.split(text)
        return b"".join(pack_ids([self.special[p]]) if p in self.special else self._plain(p)[0] for p in parts)

    def encode(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of each chunk, little-endian unsigned 32-bit; a chunk holds no blanks."""
        if not chunks:
            return []
        text = b" ".join(chunks).decode("utf-8", "replace")
        if self.special and self._cut.search(text):
            return [self._with_special(part) for part in text.split(" ")]
        return self._plain(text)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return pack_all([ids])[0]


def pack_all(lists: Sequence[Sequence[int]]) -> list[bytes]:
    """Each list of ids as bytes."""
    packed = array("I", chain.from_iterable(lists))
    if sys.byteorder == "big":
        packed.byteswap()
    flat, ends = packed.tobytes(), [0, *accumulate(4 * len(ids) for ids in lists)]
    return [flat[start:end] for start, end in zip(ends, ends[1:])]


def byte_letters(word: str) -> str:
    """The letters that stand for the word's UTF-8 bytes in a byte-level vocabulary."""
    return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(BYTE_LETTERS)


def _byte_letters() -> dict[int, int]:
    """Byte-level letters: printable Latin-1 stands for itself, other bytes for 256, 257, ..."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def text_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Encodes whole texts with the model of the ``tokenizers`` library, remembering chunks."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer_json).model
    words = WordTokenizer(tokenizer_json, lambda words: pack_all([[t.id for t in model.tokenize(byte_letters(w))] for w in words]))
    memory = ChunkMemory(words.encode)
    return lambda text: b"".join(memory.values(words.chunks(text)))
