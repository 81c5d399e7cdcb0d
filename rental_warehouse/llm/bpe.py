"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut into words by the vocabulary's split rule. The bytes of a word
are merged pair by pair, lowest rank first. The parts of a short word lie in
two flat lists: the boundaries, and for each boundary the rank of the pair that
meets there. The smallest rank is found by a scan, its boundary goes, and only
the two neighbouring ranks are looked up again. In a long word the scans would
take quadratic time, so its pairs wait in a heap.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Words of more bytes than this are merged through a heap.
SHORT_WORD = 128
#: Encoded words that a Python worker remembers; the first ones it meets are the most frequent.
REMEMBERED_WORDS = 150_000
#: Texts that a Python worker holds at a time, as strings and as ids.
TEXTS_AT_ONCE = 256

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself where it
    can be printed, else the next free one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@lru_cache(1)
def _fast_split() -> tuple[re.Pattern, frozenset[str]]:
    """The split rule for ``re``, which is faster than ``regex``, and the characters it gets wrong.

    ``re`` has no class of letters. A word character that is neither a decimal
    digit nor ``_`` is one, except for numerals such as ``²`` or ``Ⅷ``.
    """
    odd = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("No", "Nl") and c.isalnum())
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    rule = (rf"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\w{space}]|_)+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")
    return re.compile(rule), odd


class BytePairCoder:
    """Encodes and decodes as the file's own library does, without added special tokens.

    The strings of special tokens that stand in a text become their ids.
    """

    def __init__(self, vocabulary: str):
        """``vocabulary``: the JSON text of a byte-level BPE tokenizer file."""
        spec = json.loads(vocabulary)
        byte_of = _byte_letters()
        spell = lambda token: bytes(byte_of[c] for c in token)
        self.ids = {spell(t): i for t, i in spec["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {spell(a) + spell(b): rank for rank, (a, b) in reversed([*enumerate(pairs)])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        by_length = sorted(self.special, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, by_length))) if by_length else None
        self._bytes_of_decimal = {str(i): t for i, t in self.bytes_of.items()}
        self._words: dict[str, str] = {}

    # ------------------------------------------------------------------ words

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word of the split rule."""
        whole = self.ids.get(word)
        if whole is not None:  # a vocabulary entry is what its own bytes merge to
            return [whole]
        bounds = self._merge_short(word) if len(word) <= SHORT_WORD else self._merge_long(word)
        return [self.ids[word[a:b]] for a, b in zip(bounds, bounds[1:])]

    def _merge_short(self, word: bytes) -> list[int]:
        get = self.ranks.get
        bounds = list(range(len(word) + 1))
        ranks = [get(word[i:i + 2], NO_RANK) for i in range(len(word) - 1)]
        while ranks:
            low = min(ranks)
            if low == NO_RANK:
                break
            i = ranks.index(low)
            del bounds[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = get(word[bounds[i]:bounds[i + 2]], NO_RANK)
            if i:
                ranks[i - 1] = get(word[bounds[i - 1]:bounds[i + 1]], NO_RANK)
        return bounds

    def _merge_long(self, word: bytes) -> list[int]:
        n, get = len(word), self.ranks.get
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        gone = bytearray(n + 1)
        while heap:
            _, a, mid, b = heapq.heappop(heap)
            if gone[a] or gone[mid] or gone[b] or after[a] != mid or after[mid] != b:
                continue
            gone[mid] = 1
            after[a], before[b] = b, a
            for x, y, z in ((before[a], a, b), (a, b, after[b] if b < n else n + 1)):
                if x >= 0 and z <= n and (rank := get(word[x:z])) is not None:
                    heapq.heappush(heap, (rank, x, y, z))
        return [i for i in range(n + 1) if not gone[i]]

    # ------------------------------------------------------------------ texts

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        return np.fromstring(",".join(self._coded(text)), np.int32, sep=",") if text else np.zeros(0, np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join([self.bytes_of[i] for i in ids]).decode(errors="replace")

    def digest(self, text: str) -> tuple[int, str, str]:
        """The number of ids, and SHA-256 of the ids joined by commas and of the text decoded from them."""
        ids = ",".join(self._coded(text))
        tokens = ids.split(",") if ids else []
        decoded = b"".join(map(self._bytes_of_decimal.__getitem__, tokens)).decode(errors="replace").encode()
        return len(tokens), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()

    def _coded(self, text: str) -> list[str]:
        coded: list[str] = []
        for piece, special in self._pieces(text):
            if special is not None:
                coded.append(str(special))
            else:
                self._extend(coded, piece)
        return coded

    def _extend(self, coded: list[str], piece: str) -> None:
        """Add the ids of each word, joined by commas; most are remembered from earlier texts.

        Texts are first cut before spaces, which is faster than the split rule
        and cuts nowhere else: the rule never joins a space to what comes before
        it, except in white space that goes on or ends the text after the space.
        What holds more than letters is then split by the rule.
        """
        if _OPEN_SPACE.search(piece):
            stretches = self._split(piece)
        else:
            first, *rest = piece.split(" ")
            stretches = [first] if first else []
            stretches += [" " + x for x in rest]
        known = [*map(self._words.get, stretches)]
        if None in known:
            for i, word in enumerate(stretches):
                if known[i] is None:
                    if word.isalpha() or word[0] == " " and word[1:].isalpha():
                        known[i] = self._remember(word)
                    else:
                        known[i] = ",".join([self._words.get(x) or self._remember(x) for x in self._split(word)])
        coded += known

    def _remember(self, word: str) -> str:
        ids = ",".join(map(str, self.encode_word(word.encode())))
        if len(self._words) < REMEMBERED_WORDS:
            self._words[word] = ids
        return ids

    @staticmethod
    def _split(text: str) -> list[str]:
        rule, odd = _fast_split()
        return rule.findall(text) if text.isascii() or odd.isdisjoint(text) else regex.findall(SPLIT, text)

    def _pieces(self, text: str) -> Iterator[tuple[str, int | None]]:
        at = 0
        for m in self._specials.finditer(text) if self._specials else ():
            if m.start() > at:
                yield text[at:m.start()], None
            yield m[0], self.special[m[0]]
            at = m.end()
        if at < len(text):
            yield text[at:], None


_OPEN_SPACE = re.compile(r"\s (?!\S)")
_coders: dict[str, BytePairCoder] = {}


def _coder(name: str, vocabulary: str) -> BytePairCoder:
    """One coder for each vocabulary and Python worker, so that remembered words serve later tasks."""
    if name not in _coders:
        _coders[name] = BytePairCoder(vocabulary)
    return _coders[name]


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that memory follows the length of a few texts, not of all in a batch."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (array of int) of every whole text; a null text has none."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name, shared.value)
        for batch in _parts(it):
            ids = [coder.encode(t or "") for t in batch.column("text").to_pylist()]
            sizes = [*map(len, ids)]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), lists], names=["doc_id", "n_tokens", "ids"])

    name = hashlib.sha256(vocabulary.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one file of a few MB
    return docs.select("doc_id", "text").mapInArrow(batches, _schema(docs, "n_tokens bigint, ids array<int>"))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """What encoding and decoding every whole text gives, as digests.

    Columns ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by
    commas) and ``decoded_sha256`` (the text decoded from the ids). A null text
    counts as empty; repeated rows are kept; other columns are ignored.
    """
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name, shared.value)
        for batch in _parts(it):
            n, ids, back = zip(*[coder.digest(t or "") for t in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(back, pa.string())],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    name = hashlib.sha256(vocabulary.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one file of a few MB
    return docs.select("doc_id", "text").mapInArrow(
        batches, _schema(docs, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"))


def _schema(docs: DataFrame, rest: str) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {rest}"
