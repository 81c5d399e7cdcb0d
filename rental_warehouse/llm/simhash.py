"""Near-duplicates by SimHash, found through a Golay code.

The binary Golay code has 4,096 codewords of 23 bits, any two of which differ in
at least 7 bits, and every 23-bit value lies within 3 bits of exactly one. A
value gets as keys the indices of all codewords within 4 bits: one or six. Two
values that differ in at most 2 bits always share a key.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits. If two
fingerprints differ in at most 4 bits, then one of these holds:

* the third segments are equal, and the first or the second ones differ in at
  most 2 bits: they share a key beside an equal third segment;
* the first or the second segments are equal;
* the third segments differ, so the first and second together differ in at most
  3 bits; neither pair is equal, so both differ in at most 2: both share a key.

So every linked pair meets in some bucket, and each bucket checks real distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_warehouse.llm.common import small_side, written
from rental_warehouse.operators.graph import connected_components

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42

# ---------------------------------------------------------------- fingerprints


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text.

    Words are what ASCII white space separates, A-Z in lower case. Each run of
    ``shingle_words`` words, repeats included, is hashed by XXH64; a bit is set
    if it is in more than half of the hashes. A text with fewer words is one
    shingle, and one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    ones, count = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, count)
    for i in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of the whole text as a signed long."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = partial(fingerprint, shingle_words=shingle_words)
        for batch in it:
            bits = np.fromiter(map(of, batch.column("text").to_pylist()), np.uint64, len(batch))
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, bits bigint")


# ---------------------------------------------------------------- Golay keys

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011


def _remainder(values: np.ndarray) -> np.ndarray:
    """The 11-bit remainders by the generator, zero for codewords."""
    out = values.copy()
    for bit in range(22, 10, -1):
        out ^= np.where(out >> bit & 1, GENERATOR << (bit - 11), 0)
    return out


@lru_cache(1)
def _errors() -> np.ndarray:
    """For each remainder, the up to six patterns of at most 4 bits that lead to a codeword.

    The first has at most 3 bits. Only where it has exactly 3 are there others,
    five of 4 bits; elsewhere it is repeated.
    """
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, int)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for pattern, rest in zip(patterns.tolist(), _remainder(patterns).tolist()):
            table[rest, used[rest]] = pattern
            used[rest] += 1
    return np.where(table < 0, table[:, :1], table)


def golay_keys(values: np.ndarray) -> np.ndarray:
    """For each 23-bit value, the 12-bit indices of the codewords within 4 bits, in six columns."""
    return (values[:, None] ^ _errors()[_remainder(values)]) >> 11


def bucket_keys(bits: np.ndarray) -> np.ndarray:
    """The buckets of each fingerprint, in 50 columns; some repeat. The top bits name the kind of bucket."""
    low, mid, high = (bits & 0x7FFFFF).astype(np.int64), (bits >> 23 & 0x7FFFFF).astype(np.int64), (bits >> 46).astype(np.int64)
    a, b = golay_keys(low), golay_keys(mid)
    both = (a[:, :, None] << 12 | b[:, None, :]).reshape(len(bits), 36)
    return np.hstack([
        0 << 40 | high[:, None] << 12 | a, 1 << 40 | high[:, None] << 12 | b,
        2 << 40 | low[:, None], 3 << 40 | mid[:, None], 4 << 40 | both])


# ---------------------------------------------------------------- links


def _near(a: np.ndarray, b: np.ndarray | np.uint64, most_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= most_bits


def _forest(bits: np.ndarray, most_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is linked within one bucket, one fewer than it has members at most.

    Each member is compared with those not reached yet. In a dense group the
    first comparison reaches nearly all, so large groups of copies are cheap.
    """
    rest = np.unique(bits)
    while len(rest) > 1:
        ahead, rest = [rest[0]], rest[1:]
        while ahead and len(rest):
            at = ahead.pop()
            near = _near(rest, at, most_bits)
            if near.any():
                reached, rest = rest[near], rest[~near]
                yield from zip(repeat(int(at)), reached.tolist())
                ahead += list(reached)


def _links_of_buckets(keys: np.ndarray, bits: np.ndarray, most_bits: int, small: int = 16) -> np.ndarray:
    """Links within runs of equal keys: all pairs of small runs, a spanning forest of larger ones."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.append(0, cuts), np.append(cuts, len(keys))
    sizes = np.repeat(ends - starts, ends - starts)
    found = [np.zeros((0, 2), np.uint64)]
    for step in range(1, small):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & (sizes[step:] <= small))
        if not len(same):
            break
        linked = same[_near(bits[same], bits[same + step], most_bits)]
        found.append(np.stack([bits[linked], bits[linked + step]], axis=1))
    for i in np.flatnonzero(ends - starts > small):
        found.append(np.array([*_forest(bits[starts[i]:ends[i]], most_bits)], np.uint64).reshape(-1, 2))
    links = np.concatenate(found)
    return np.unique(links[links[:, 0] != links[:, 1]], axis=0)


def fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join up all fingerprints that chains of near ones connect.

    ``distinct`` has one column ``bits`` without repeats.
    """
    if not 0 <= most_bits <= 4:
        raise ValueError("the keys find pairs that differ in at most 4 bits")

    def keyed(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for i in range(0, len(bits), 4096):
                part = bits[i:i + 4096]
                keys = np.sort(bucket_keys(part), axis=1)
                new = np.hstack([np.ones((len(part), 1), bool), keys[:, 1:] != keys[:, :-1]])
                yield pa.record_batch([pa.array(keys[new]), pa.array(np.repeat(part, new.sum(1)).view(np.int64))], names=["key", "bits"])

    def linked(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # the last bucket so far, which may go on
        for batch in it:
            keys, bits = batch.column("key").to_numpy(), batch.column("bits").to_numpy().view(np.uint64)
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and held[0][0][0] == keys[-1]:
                held.append((keys, bits))
                continue
            held.append((keys[:cut], bits[:cut]))
            yield links(held)
            held = [(keys[cut:], bits[cut:])]
        if held:
            yield links(held)

    def links(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, bits = (np.concatenate(x) for x in zip(*parts))
        a, b = _links_of_buckets(keys, bits, most_bits).T.copy().view(np.int64)
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    buckets = distinct.mapInArrow(keyed, "key bigint, bits bigint").repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(linked, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The fingerprint and the group of near-duplicates of every row.

    Columns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that a chain of fingerprints at
    most ``most_bits`` apart leads to. Texts without words share fingerprint 0
    and are linked like any others. Repeated rows are kept; a null id takes part
    but never names a group unless all its ids are null. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    first = written(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(first.select("bits"), most_bits))
    linked = first.join(roots, F.col("bits") == F.col("node")).select("bits", "root", "first_id")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(lowest, "root").select("bits", "component_id")
    # Written, so that the last join is a stage of its own, which is split where one fingerprint is very common.
    groups = written(first.join(moved, "bits", "left").select(
        "bits", F.coalesce("component_id", "first_id").alias("component_id")), "fingerprint-groups")
    return rows.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    A document is known by its id. Should rows with one id and different texts
    belong to different groups, they stay if the id names one of the groups.
    """
    found = near_duplicates(docs, shingle_words, most_bits)
    gone = found.groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("component_id")).alias("gone")).where("gone")
    return docs.join(small_side(written(gone.select("doc_id"), "near-copies")), "doc_id", "left_anti").select(docs.columns)
