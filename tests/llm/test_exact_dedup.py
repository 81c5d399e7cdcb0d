"""Exact duplicates against plain grouping, on rows made up for the tests."""

import hashlib
import re
from collections import defaultdict

import pytest

from rental_warehouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

LONG = "word " * 50_000
ROWS = [
    (9, "a  b", "x"), (4, "a b", "y"), (7, "a\t\n b", None), (5, "a b ", "x"), (6, " a b", "x"), (1, None, "x"), (2, "", "x"),
    (3, " ", "x"), (10, LONG, "x"), (8, LONG, "x"), (11, LONG[:-6] + "words", "x"), (12, "p" * 300 + "q", "x"),
    (13, "p" * 300 + "r", "x"), (4, "a b", "y"), (4, "other", "y"), (None, "a b", "x"), (None, "alone", "x"), (14, "ab", "x"),
]
SCHEMA = "doc_id bigint, text string, keep_id string"


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("hash_all", [True, False])
def test_groups(spark, hash_all):
    by_text = defaultdict(list)
    for r in ROWS:
        by_text[_plain(r[1])].append(r[0])
    got = exact_duplicates(spark.createDataFrame(ROWS, SCHEMA), hash_all).collect()
    want = [(i, min(x for x in ids if x is not None) if any(ids) else None, len(ids)) for ids in by_text.values() for i in ids]
    assert sorted([tuple(r)[:3] for r in got], key=str) == sorted(want, key=str)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(by_text) and all(r.doc_id == r.keep_id for r in kept)
    if hash_all:
        assert {r.text_sha256 for r in kept} == {hashlib.sha256(t.encode()).hexdigest() for t in by_text}


def test_drop_keeps_one_row_of_each_text(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    got = kept.collect()
    assert sorted(_plain(r.text) for r in got) == sorted({_plain(r[1]) for r in ROWS})
    assert {r.doc_id for r in got} == {4, 5, 6, 1, 3, 8, 11, 12, 13, 14, None}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).collect() == drop_exact_duplicates(docs).collect() == []
