"""Mixing sources: targets, block permutations and what each document gives. All rows are made up."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rental_warehouse.llm import mixing


def _targets(sizes):
    """Shares by weight; full sources drop out and the rest share again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        factor = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if factor * weight[s] > 2 * sizes[s]}
        if not full:
            return out | {s: factor * weight[s] for s in open_}
        out |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return out


def test_targets(spark):
    rng = random.Random(1)
    for n in (1, 2, 5, 17):
        sizes = {f"s{i}": int(10 ** rng.uniform(0, 5)) for i in range(n)} | {None: 500, "é": 0, "Z": 40}
        got = mixing.targets(spark.createDataFrame([*sizes.items()], "source string, source_size bigint")).collect()
        assert {r.source: r.target for r in got} == pytest.approx(_targets(sizes))


def test_permutation(spark):
    for n in (1, 2, 3, 10, 257):
        at = mixing.permuted(F.col("id"), F.lit(n).cast("bigint"), F.lit(9).cast("bigint"))
        got = [r[0] for r in spark.range(n).orderBy("id").select(at).collect()]
        assert sorted(got) == [*range(n)]
    assert got != [*range(n)]


def _rows():
    rng = random.Random(2)
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(rng.randint(0, 400))), rng.choice(["a", "a", "a", "a", "b", "c", None]), 0) for i in range(400)]
    return [*rows, (500, None, "a", 0), (501, " \n ", "b", 0), (502, "\tone  two\n", "c", 0), rows[3], rows[3], (None, "x y", None, 0)]


def test_words_taken(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, taken int")
    got = mixing.mix_shares(docs, block_words=16).collect()
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((r[0] or -1, len((r[1] or "").split())) for r in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    want = _targets(sizes)
    of_target = {round(t, 6): s for s, t in want.items()}
    for r in got:
        taken[of_target[round(r.target, 6)]] += r.taken
        assert r.source_size == sizes[of_target[round(r.target, 6)]]
    assert all(abs(taken[s] - want[s]) <= 3 + 0.01 * want[s] for s in want)
    assert all(bool(r.shards) == (r.taken > 0) for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_shares(docs, block_words=16).collect()))


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000}, {"a": 150, "b": 1000, "c": 150}, {"a": 1, "b": 2, "c": 3}, {"a": 129}])
def test_sources_shorter_than_a_block(spark, sizes):
    rows = [(i, " ".join(["word"] * n), s) for i, (s, n) in enumerate(sizes.items())]
    got = mixing.mix_shares(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    want = _targets(sizes)
    assert all(abs(r.taken - want[rows[r.doc_id][2]]) <= 1 for r in got)


def test_texts_are_unbroken_runs(spark):
    docs = spark.createDataFrame([(i, " ".join(f"{i}x{j}" for j in range(3000)) + "\n", "abc"[i % 3]) for i in range(9)], "doc_id bigint, text string, source string")
    rows = mixing.mix_documents(docs, block_words=16).collect()
    assert len(rows) > 100
    for r in rows:
        at = [int(w.split("x")[1]) for w in r.text.split()]
        assert at == [*range(at[0], at[0] + len(at))]


def test_mixed_texts_hold_the_words_taken(spark):
    docs = spark.createDataFrame(_rows(), "doc_id bigint, text string, source string, n_chars int")
    per_id = lambda pairs: {k: sum(n for i, n in pairs if i == k) for k in {i for i, n in pairs if n}}
    mixed = mixing.mix_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert per_id([(r.doc_id, len(r.text.split())) for r in rows]) == per_id([(r.doc_id, r.taken) for r in mixing.mix_shares(docs, 16).collect()])
    texts = {r[0]: r[1] for r in _rows()}
    assert all(set(r.text.split()) <= set(texts[r.doc_id].split()) and r.n_chars == len(r.text) for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixing.mix_shares(docs).collect() == mixing.mix_documents(docs).collect() == []
