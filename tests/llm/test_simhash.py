"""SimHash groups against brute force over all pairs, on rows made up for the tests."""

import random

import numpy as np
import pytest
import xxhash

from rental_warehouse.llm import simhash


def _plain_fingerprint(text):
    words = [w for w in "".join(c if c not in " \t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    runs = [words[i:i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(bits):
    """Smallest position linked to each value, by comparing all pairs."""
    root = list(range(len(bits)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 4:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(bits))]


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b C d", "a b c d e", "É é\x0bX y z \x1c q", "x " * 90_000])
def test_fingerprint_rule(text):
    assert simhash.fingerprint(text) == _plain_fingerprint(text)


def test_values_within_two_bits_share_a_golay_key():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 23, 400)
    keys = simhash.golay_keys(values)
    for i in range(23):
        for j in range(i + 1):
            other = simhash.golay_keys(values ^ (1 << i) ^ (1 << j if j < i else 0))
            assert (keys[:, :, None] == other[:, None, :]).any((1, 2)).all()


def test_every_near_pair_shares_a_bucket():
    rng = random.Random(3)
    bits = [rng.getrandbits(64) for _ in range(3000)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(1, 4))) for b in bits]
    a, b = (simhash.bucket_keys(np.array(x, np.uint64)) for x in (bits, near))
    assert (a[:, :, None] == b[:, None, :]).any((1, 2)).all()


def test_links_join_what_all_pairs_join(spark):
    rng = random.Random(4)
    bits = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):  # chains and one dense group
        bits.append(rng.choice(bits[:80]) ^ sum(1 << i for i in rng.sample(range(64), rng.randint(1, 5))))
    bits += [bits[0] ^ 1 << i ^ 1 << j for i in range(20) for j in range(i)]
    bits = sorted(set(bits))
    signed = [b - (1 << 64) * (b >> 63) for b in bits]
    links = simhash.fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits bigint")).collect()
    at = {b: i for i, b in enumerate(signed)}
    assert all((bits[at[x.a]] ^ bits[at[x.b]]).bit_count() <= 4 for x in links)
    root = list(range(len(bits)))
    for _ in range(len(bits)):
        before = list(root)
        for x in links:
            root[at[x.a]] = root[at[x.b]] = min(root[at[x.a]], root[at[x.b]])
        if root == before:
            break
    assert root == _groups(bits)


def test_groups_of_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(900)]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(6)]
    texts = [*base, *[b + " tail" for b in base], base[0], base[0], None, "", "  ", "one two"]
    rows = [(len(texts) - i, t, "made up") for i, t in enumerate(texts)] + [(None, base[1], None), (3, "", "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    bits = [_plain_fingerprint(r[1]) for r in rows]
    groups = _groups(bits)
    first = {g: min(r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None) for g in set(groups)}
    assert got == sorted(((r[0], f"{b:016x}", first[g]) for r, b, g in zip(rows, bits, groups)), key=str)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect() if r.doc_id is not None} == set(first.values())


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
