"""Language identification: held-out accuracy on made-up languages, whole texts and odd rows."""

import random

import numpy as np

from rental_warehouse.llm import language_id


def _texts(language, n, seed):
    rng = random.Random(f"{language}{seed}")
    syllables = {"aa": ["ba", "lo", "né", "ti"], "bb": ["sch", "ür", "ot", "kei"], "cc": ["wh", "in", "ou", "gle"]}[language]
    return [" ".join("".join(rng.choices(syllables, k=3)) for _ in range(rng.randint(3, 300))) for _ in range(n)]


def _network(spark):
    rows = [(t, lang, "x") for lang in ("aa", "bb", "cc") for t in _texts(lang, 60, 1)] + [(None, "aa", "x"), ("ba", None, "x"), ("12", "dd", "x")]
    return language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string, rank string"))


def test_held_out_texts_and_odd_rows(spark):
    network = _network(spark)
    assert network.languages == ["aa", "bb", "cc"]
    rows = [(i, t, lang) for lang in ("aa", "bb", "cc") for i, t in enumerate(_texts(lang, 40, 2))]
    rows += [(900, None, "und"), (901, "", "und"), (902, "12 !? ²", "und"), (903, "ba " * 5 + "schürotkei " * 20_000, "bb"), (None, "né né balo", "aa")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, language string")
    got = language_id.identify_languages(docs.withColumnRenamed("language", "truth"), network).collect()
    assert len(got) == len(rows)
    assert np.mean([r.language.lang_pred == r.truth for r in got]) > 0.98
    assert all(0 <= r.language.score <= 1 for r in got)
    assert all(r.language.lang_pred == r.truth for r in got if r.doc_id is None or r.doc_id >= 900)
    kept = language_id.keep_identified(docs, network)
    assert kept.columns == docs.columns and kept.where("language = 'und'").count() == 0
    assert kept.count() == len(rows) - 3


def test_pair_tables_give_what_the_kernels_give():
    network = language_id.ByteNetwork.fresh(["a", "b"], 1)
    windows = np.random.default_rng(2).integers(0, 256, (5, language_id.WINDOW)).astype(np.uint8)
    plain = network.probabilities(network.responses(windows)[0])
    assert np.allclose(language_id.Classifier(network, 2).window_probabilities(windows), plain, atol=1e-5)


def test_without_labels_or_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert language_id.learn_languages(empty) is None
    assert language_id.identify_languages(empty, None).collect() == []
    some = spark.createDataFrame([("abc",)], "text string")
    assert language_id.identify_languages(some, None).first().language.lang_pred == "und"


def test_copies_of_a_text_are_one_example(spark):
    texts = [(t, lang) for lang in ("aa", "bb") for t in _texts(lang, 40, 1)]
    plain = spark.createDataFrame(texts, "text string, lang string")
    copied = spark.createDataFrame(texts + [texts[0]] * 2000, "text string, lang string").repartition(7)
    one, other = (language_id.learn_languages(d, rows_per_language=30) for d in (plain, copied))
    assert one.languages == other.languages
    assert all(np.array_equal(a, b) for a, b in zip(one.kernels, other.kernels))


def test_without_labels_all_texts_with_a_letter_are_kept(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 + 3", "en"), (4, None, "en"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = language_id.keep_identified(docs, language_id.learn_languages(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
