"""BPE coding against the tokenizers library, on texts made up to be awkward."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rental_warehouse.llm import bpe

PARTS = ["a", "b", "the", " ", "  ", "\n", "\t", "'s", "'re", "'S", "é", "ß", "²", "Ⅷ", "½", "٣", "中", "一", "\xa0", " ", "\x1c", "\x85",
         "_", "-", "1", "23", "<|endoftext|>", "😀", "́", "ſ", "\r\n", "अ", "ा", " \n", "　", "​", "﻿", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    odd = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(3000)]
    return [*odd, "a" * 5000, "ab" * 3000, " " * 3000, "\n " * 500, "the" * 2000 + "x", "é" * 700, "word " * 30_000]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_same_ids_and_texts_as_the_library(library, texts):
    coder = bpe.BytePairCoder(bpe.read_vocabulary())
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text).tolist() == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_documents(spark, library, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts[::40])] + [(None, "a b", "x"), (1, None, "x"), (1, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    want = []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), _sha(",".join(map(str, ids))), _sha(library.decode(ids, skip_special_tokens=False))))
    got = bpe.encoding_digests(docs, bpe.read_vocabulary()).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    encoded = bpe.encode_documents(docs, bpe.read_vocabulary()).collect()
    assert sorted(str((r.doc_id, r.n_tokens, _sha(",".join(map(str, r.ids))))) for r in encoded) == sorted(str(w[:3]) for w in want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert bpe.encoding_digests(docs, bpe.read_vocabulary()).collect() == bpe.encode_documents(docs, bpe.read_vocabulary()).collect() == []


def test_few_texts_are_held_at_a_time():
    batch = pa.record_batch([pa.array(range(1000))], names=["doc_id"])
    parts = [*bpe._parts([batch, batch.slice(0, 0)])]
    assert max(map(len, parts)) <= bpe.TEXTS_AT_ONCE < 1000
    assert [i for p in parts for i in p.column("doc_id").to_pylist()] == [*range(1000)]
