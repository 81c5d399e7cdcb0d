"""Nearest neighbours against brute force, on vectors made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from rental_warehouse.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, rank int"


def _plain(rows, k):
    usable = {i: v for i, v, _ in rows if i is not None and v and len(v) == 16 and None not in v and all(map(math.isfinite, v)) and any(v)}
    out = {}
    for i in usable:
        if i % 20 == 0:
            scores = [(-math.fsum(a * b for a, b in zip(usable[i], v)), j) for j, v in usable.items() if j != i]
            out[i] = [(j, -s) for s, j in sorted(scores)[:k]]
    return out


def _rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 3000)] + 0.5 * rng.normal(size=(3000, 16))) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]  # a very common vector
    rows = [(i, v, 0) for i, v in enumerate(vectors.astype(np.float32).tolist())]
    bad = [None, [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [math.nan], [1.0] * 15 + [math.inf], [1.0] * 15, []]
    return [*rows, *[(4000 + 20 * i, v, 0) for i, v in enumerate(bad)], (None, [1.0] * 16, 0), rows[120], rows[7]]


def test_recall_order_and_ties(spark):
    rows = _rows()
    want = _plain(rows, 20)
    frame = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, sample_rows=1500, leaf_rows=64)
    got = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len({*got[q]} & {*want[q]}) / 20 for q in want]) >= 0.9
    assert got[120] == want[120]  # all of one score: the smallest ids


def test_few_or_no_vectors(spark):
    few = [(0, [1.0, 0.0], 0), (1, [0.5, 1.0], 0), (20, [2.0, 0.0], 0)]
    got = neighbours.nearest(spark.createDataFrame(few, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 20, 2.0), (0, 2, 1, 0.5), (20, 1, 0, 2.0), (20, 2, 1, 1.0)]
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []
    assert neighbours.nearest(spark.createDataFrame([(7, [1.0], 0)], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []


def test_the_floor_leaves_enough_in_tables_of_any_size():
    sample = np.random.default_rng(3).normal(size=(2000, 16))
    forest = neighbours.Forest.fit(sample, float(np.linalg.norm(sample, axis=1).max()), 2, 64)
    for rows in (2000, 20_000, 10 ** 9):
        _, floor = forest.search(sample[:50], 20, 1.1, rows)
        assert ((sample[:50] @ sample.T >= floor[:, None] - 1e-9).sum(1) > 20).all()


def test_one_vector_of_another_length_changes_nothing_else(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).tolist(), 0) for i in range(200)]
    asked = F.col("vec_id") % 20 == 0
    want = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), asked).collect()
    got = neighbours.nearest(spark.createDataFrame([*rows, (900, [1.0] * 17, 0), (901, [1.0], 0)], SCHEMA), asked).collect()
    assert len(want) == 200 and sorted(got) == sorted(want)
