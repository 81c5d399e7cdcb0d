"""The whole preparation of a corpus, on documents made up for the test."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from rental_warehouse.session import run_dir

WORDS = {
    "en": "the rain fell on old houses while people walked home through narrow streets and talked about their day".split(),
    "de": "der Regen fiel auf alte Häuser während Leute durch enge Gassen nach Hause gingen und über ihren Tag sprachen".split(),
}


def _documents():
    rnd = random.Random(8)
    rows = []
    for i in range(60):
        lang = "de" if i % 3 == 0 else "en"
        text = " ".join(rnd.choice(WORDS[lang]) for _ in range(rnd.choice([30, 200, 700]))) + "."
        rows.append((i, text, lang, "news" if i % 2 else "web", len(text)))
    copies = [(100 + i, text.replace(" ", "\n", 3), *rest) for i, text, *rest in rows[:10]]
    near = [(200 + i, f"{text} End", *rest) for i, text, *rest in rows if len(text) > 3000][:5]
    return rows, copies, near, [(300, None, "en", "web", 0), (301, "12 34", None, "web", 5)]


def test_from_documents_to_tokens(spark):
    rows, copies, near, odd = _documents()
    folder = run_dir(spark, "test-corpus")
    spark.createDataFrame([*rows, *copies, *near, *odd], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{folder}/documents.parquet")
    tokens = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = {r[0]: r[1] for r in rows}
    taken = {"news": 0, "web": 0}
    for r in tokens:
        assert r.doc_id in texts, "copies, near copies and texts without a language are gone"
        part = tokenizer.decode(list(r.ids), skip_special_tokens=False)
        assert part and part in texts[r.doc_id], "every text is an unbroken part of its document"
        taken["news" if r.doc_id % 2 else "web"] += len(part.split())
    size = sum(len(t.split()) for t in texts.values())
    news = sum(len(t.split()) for i, t in texts.items() if i % 2)
    want = min(2 * news, 1.5 * size * 5 / 7)
    assert abs(taken["news"] - want) < 0.02 * size and abs(taken["web"] - (1.5 * size - want)) < 0.02 * size
