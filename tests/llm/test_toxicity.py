"""Toxicity: learned stems, folding, exception phrases and odd rows. All texts are made up for the tests."""

import random

from rental_warehouse.llm import toxicity


def _score(text, lexicon=None):
    return toxicity.toxicity(text, toxicity._automaton(tuple((lexicon or toxicity.SEED).items()), toxicity.EXCEPTIONS))


def test_folding_and_exceptions():
    plain = _score("you are an idiot and a moron")
    assert plain > 0.7
    assert _score("you are an 1d10t and a mоrоn") == plain  # digits, and two Cyrillic letters
    assert _score("you are an ＩＤＩＯＴ and a MORON") == plain
    assert _score("misidiot") == _score("") == _score(None) == 0
    lexicon = {"trash": 1.0}
    assert _score("put it in the trash can", lexicon) == 0 < _score("put it in the trash", lexicon)
    assert 0 < _score("idiot " + "word " * 5000) < 0.7


def test_learned_from_labels(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abdeghilmnoprstu", k=rng.randint(3, 9))) for _ in range(400)]
    docs, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=60)
        if toxic := i % 5 == 0:
            text[rng.randrange(60)] = text[rng.randrange(60)] = "vexqu" + rng.choice(["a", "or", "ish"])
        docs.append((i, " ".join(text), "x"))
        labels.append((i, int(toxic)))
    docs += [(None, "vexqua", "x"), (700, None, "x"), (1, docs[1][1], "again")]
    labels += [(None, 1), (5, None), (701, 1), (1, 0)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, score string")
    lexicon = toxicity.learn_lexicon(frame, spark.createDataFrame(labels[:400] + labels[600:], "doc_id bigint, toxic int"))
    assert any(stem.startswith("vexq") for stem in lexicon)
    got = toxicity.score_documents(frame, lexicon).collect()
    assert len(got) == len(docs)
    held_out = [(r.score >= 0.7) == (r.doc_id % 5 == 0) for r in got if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert sum(held_out) >= 0.97 * len(held_out)


def test_short_words_and_text_without_spaces(spark):
    rng = random.Random(4)
    letters = [chr(0x4E00 + i) for i in range(300)]
    docs = []
    for i in range(400):
        chinese, latin = rng.choices(letters, k=60), rng.choices(["zubber", "rain", "of", "zu"], k=30)
        if i % 4 == 0:
            chinese[30:30], latin[10:10] = "龘龗", ["zub"]
        docs.append((i, "".join(chinese) if i % 8 < 4 else " ".join(latin)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(docs, "doc_id bigint, text string"), labels, seed={})
    assert set(lexicon) == {"龘龗", "zub"}
    assert _score("一二龘龗三", lexicon) > 0 < _score("a zub!", lexicon)
    assert _score("龘一龗", lexicon) == _score("zubber", lexicon) == _score("a-xzub", lexicon) == 0
    assert _score("一idiot二") > 0


def test_without_labels_or_rows(spark):
    docs, labels = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.learn_lexicon(docs, labels) == toxicity.SEED
    assert toxicity.score_documents(docs, toxicity.SEED).collect() == []
