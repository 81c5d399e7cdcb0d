"""The hash tree against one built in plain Python, on documents made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rental_warehouse.llm.manifest import verify_documents

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, place int"


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _tree(nodes):
    """The root, and for each leaf the other nodes of each run on its way up with its own place among them."""
    paths, ways = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run, members in zip(range(len(runs)), [ways[i:i + 8] for i in range(0, len(ways), 8)]):
            for place, leaves in enumerate(members):
                for leaf in leaves:
                    paths[leaf].append((runs[run][:place], runs[run][place + 1:]))
        nodes = [_h(*run) for run in runs]
        ways = [sum(ways[i:i + 8], []) for i in range(0, len(ways), 8)]
    return nodes[0], paths


def _expected(rows, changed):
    languages = {}
    for r in rows:
        languages.setdefault(r[2], []).append(((r[0] is not None, r[0] or 0), _leaf(*r), _leaf(*changed(r)), r[0]))
    order = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([leaf for _, leaf, _, _ in sorted(languages[lang], key=lambda x: x[:2])]) for lang in order}
    root, top_paths = _tree([trees[lang][0] for lang in order])
    out = []
    for lang, above in zip(order, top_paths):
        subroot, paths = trees[lang]
        for (_, leaf, received, doc_id), path in zip(sorted(languages[lang], key=lambda x: x[:2]), paths):
            node = received
            for left, right in path + above:
                node = _h(*left, node, *right)
            proof = _h(*[s for left, right in path + above for s in left + right])
            out.append((doc_id, leaf, subroot, root, proof, node, node == root))
    return out


ODD = [
    (1, "Aé\U0001f600", "en", "web", 3), (2, None, None, None, None), (3, "", "", "web", 0), (None, "x", "en", "web", 1),
    (2**60 + 1, "Big id", "en", "web", 6), (7, "Twice", "fr", "web", 5), (7, "Twice", "fr", "web", 5), (7, "Other", "fr", "web", 5),
    (9, "WORD " * 100_000, "de", "web", 500_000), (10, "-", "-", "-", 1), (11, "a", "=", None, 1),
]
LANGUAGES = [(i, f"Text {i}", f"l{i}", "web", 6) for i in range(70)]
LARGE = [(i * 7 % 9001, f"Text {i}" if i % 5 else "lower", "en" if i % 50 else "fr", "web", i) for i in range(9001)]


@pytest.mark.parametrize("rows", [ODD, LANGUAGES, LARGE, ODD[:1], LARGE[1:9], LARGE[1:10]], ids=["odd", "languages", "large", "one", "eight", "nine"])
def test_equals_plain_tree(spark, rows):
    docs = spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA).repartition(7)
    received = F.when(F.col("doc_id") % 2 == 1, F.lower("text")).otherwise(F.col("text"))
    got = [tuple(r) for r in verify_documents(docs, {"text": received}).collect()]
    want = _expected(rows, lambda r: (r[0], r[1].lower() if r[1] and r[0] and r[0] % 2 else r[1], *r[2:]))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_unchanged_documents_are_verified(spark):
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert all(r.verified for r in verify_documents(docs).collect())


def test_empty_table(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA)).collect() == []
