"""Secret scans: rules found through a trigram index of each block of texts.

From every rule's regular expression follows a Boolean query over trigrams that
any match must contain. For each block of texts an inverted index lists the
texts that hold each trigram the queries name; intersecting and joining the
lists leaves a few candidates, and only those are searched with the expression.
A rule without a mandatory trigram is searched in every text. The index lives
as long as its block, so nothing is shuffled and memory is bounded by the block.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched from left to right without overlaps; a match counts if the
    text of ``group`` has at least ``shortest`` characters, and one that does not is passed over."""

    kind: str
    pattern: str
    shortest: int = 0
    group: int = 0
    any_case: bool = False


#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY(?: BLOCK)?-----"),
    Rule("bearer", r"bearer\x20+[a-z0-9._~+/-]+=*", 27, any_case=True),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("prefixed_key", r"(?:ghp_|gho_|ghs_|glpat-|xoxb-|xoxp-|sk_live_|rk_live_)[A-Za-z0-9-]+", 20),
    Rule("url_password", r"(?<![a-z])[a-z]+://[^\s/:@]+:[^\s/:@]{4,}@[A-Za-z0-9]", any_case=True),
)

# ---------------------------------------------------------------- trigram queries

#: A query is True (any text), a trigram, or ("and" | "or", queries...).
Query = bool | str | tuple
MOST_STRINGS = 64


def _join(kind: str, parts: list[Query]) -> Query:
    sure = kind == "or"
    if any(p is True for p in parts) if sure else not [p for p in parts if p is not True]:
        return True
    parts = sorted({p for p in parts if p is not True}, key=str)
    return parts[0] if len(parts) == 1 else (kind, *parts)


def _of_strings(strings: set[str]) -> Query:
    """What a text holds if it holds one of the strings."""
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in strings])


def _strings(token: tuple) -> set[str] | None:
    """All strings that a part of an expression matches, if they are few."""
    kind, value = token
    if kind is op.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if kind is op.IN and all(k is op.LITERAL and v < 128 for k, v in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[3])
    if kind is op.BRANCH:
        each = [_joined(x) for x in value[1]]
        return None if None in each or len(out := set().union(*each)) > MOST_STRINGS else out
    if kind is op.MAX_REPEAT and value[1] == 1:
        once = _joined(value[2])
        return once if value[0] else once and once | {""}
    return None


def _joined(tokens: list[tuple]) -> set[str] | None:
    out = {""}
    for token in tokens:
        each = _strings(token)
        if each is None or len(out) * len(each) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in each}
    return out


def _needs(tokens: list[tuple]) -> Query:
    """The query of a sequence: of each run of parts with few strings, and of the parts between."""
    parts, run = [], {""}
    for token in tokens:
        each = _strings(token)
        if each is not None and len(run) * len(each) <= MOST_STRINGS:
            run = {a + b for a in run for b in each}
            continue
        parts.append(_of_strings(run))
        run = each or {""}
        kind, value = token
        if each is not None:
            continue
        if kind is op.SUBPATTERN:
            parts.append(_needs(value[3]))
        elif kind is op.BRANCH:
            parts.append(_join("or", [_needs(x) for x in value[1]]))
        elif kind is op.MAX_REPEAT and value[0]:
            parts.append(_needs(value[2]))
    return _join("and", [*parts, _of_strings(run)])


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of an expression contains."""
    return _needs(_parser.parse(pattern))


def trigrams_of(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(trigrams_of, query[1:]))
    return set() if query is True else {query}


# ---------------------------------------------------------------- the index of a block

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


class Scanner:
    """Finds the spans of all rules in blocks of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.expressions = [re.compile(r.pattern, re.ASCII | re.IGNORECASE * r.any_case) for r in rules]
        self.queries = [trigram_query(r.pattern) for r in rules]
        self.trigrams = sorted(set().union(*map(trigrams_of, self.queries)))
        self.number = np.zeros(1 << 21, np.uint16)  # trigrams of ASCII characters, 7 bits each
        for i, t in enumerate(self.trigrams, 1):
            a, b, c = t.encode()
            self.number[a << 14 | b << 7 | c] = i

    def postings(self, texts: pa.StringArray) -> Callable[[str], np.ndarray]:
        """For each trigram of the queries, the ascending positions of the texts that hold it."""
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        bounds = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
        found_at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint16)]
        for start in range(0, max(0, len(raw) - 2), 1 << 20):
            part = raw[start:start + (1 << 20) + 2]
            low = _LOWER[part]
            code = (low[:-2] & 127) << 14 | (low[1:-1] & 127) << 7 | (low[2:] & 127)
            number = self.number[code]
            at = np.flatnonzero(number)
            found_at.append(at + start)
            found.append(number[at])
        at, number = np.concatenate(found_at), np.concatenate(found)
        row = np.searchsorted(bounds, at + bounds[0], side="right") - 1
        pairs = np.unique(number.astype(np.int64) << 32 | row)
        numbers, rows = pairs >> 32, pairs & 0xFFFFFFFF
        cuts = np.searchsorted(numbers, np.arange(1, len(self.trigrams) + 2))
        lists = {t: rows[a:b] for t, a, b in zip(self.trigrams, cuts, cuts[1:])}
        return lists.__getitem__

    def candidates(self, query: Query, postings: Callable[[str], np.ndarray], rows: int) -> np.ndarray:
        if query is True:
            return np.arange(rows)
        if isinstance(query, str):
            return postings(query)
        merge = np.intersect1d if query[0] == "and" else np.union1d
        first, *rest = (self.candidates(q, postings, rows) for q in query[1:])
        for other in rest:
            first = merge(first, other)
        return first

    def scan(self, texts: pa.StringArray) -> list[list[tuple[int, int, int]]]:
        """For each text, its spans as (start, number of the rule, end) in order."""
        strings = texts.to_pylist()
        postings = self.postings(texts)
        spans: list[list[tuple[int, int, int]]] = [[] for _ in strings]
        for k, (rule, expression, query) in enumerate(zip(self.rules, self.expressions, self.queries)):
            for i in self.candidates(query, postings, len(strings)).tolist():
                for m in expression.finditer(strings[i]):
                    a, b = m.span(rule.group)
                    if b - a >= rule.shortest:
                        spans[i].append((m.start(), k, m.end()))
        for found in spans:
            found.sort()
        return spans


@lru_cache(4)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _block(texts: pa.Array) -> pa.StringArray:
    return pc.fill_null(texts, "")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end) in the order of their starts.

    Offsets count code points and the end is exclusive. Every whole text is
    covered; a null text counts as empty and repeated rows are kept.
    """
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans]
                     for spans in _scanner(rules).scan(_block(batch.column("text")))]
            kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


#: The kinds that the digest of a scan counts and hashes; the other rules add spans to these.
BASE = ("assign", "access", "hex")


def secret_digests(secrets: DataFrame) -> DataFrame:
    """Counts and a digest of the base kinds, and all spans as text.

    Takes what ``find_secrets`` returns. Columns: ``doc_id``, ``n_assign``,
    ``n_access``, ``n_hex``, ``base_sha256`` (of the base spans, each as
    kind:start:end, joined by commas) and ``spans`` (all of them likewise).
    """
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return secrets.select("doc_id", *map(count, BASE), F.sha2(text(base), 256).alias("base_sha256"), text("secrets").alias("spans"))
