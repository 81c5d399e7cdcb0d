"""Toxicity scores from a weighted lexicon of word stems.

The lexicon is learned from labelled documents: stems that toxic documents use
far more often than others, weighted by how much more. Texts are folded first,
so that look-alike letters of other alphabets and digits written for letters
match too. Words too short for a stem count only as whole words; scripts without
spaces between words are learned and matched by runs of letters at any place. One Aho-Corasick automaton finds all stems and exception phrases in a
single pass over the whole text; a stem inside such a phrase does not count. The
sum of the weights is divided by the root of the length, since long texts hold
some stems by chance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Letters that look like Latin ones (Cyrillic, Greek, full width), then digits and signs written for letters.
LOOKALIKES = (
    "авсԁеһіјӏорԛѕтԝхуɡ" "αεικνορτυχ" + "".join(chr(0xFF41 + i) for i in range(26)) + "013457@$",
    "abcdehijlopqstwxyg" "aeikvoptux" "abcdefghijklmnopqrstuvwxyz" "oieastas",
)
#: Common insults, known without any label.
SEED = {
    "idiot": 1.0, "imbecile": 1.0, "moron": 1.0, "stupid": 0.8, "scum": 1.0, "loser": 0.8, "pathetic": 0.7,
    "worthless": 0.7, "disgusting": 0.7,
}
#: Phrases in which a stem is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "clownfish", "pathetic fallacy", "loser bracket")

SLICES = 64
STEM_LETTERS = (4, 8)
#: Letters of a run in a script without spaces; a longer insult counts by each of its longest runs.
RUN_LETTERS = (1, 4)
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
#: A stem must be so many times as frequent among toxic documents as among the others.
LEAST_RATIO = 40.0
#: At a sum of weights of this many times the root of the length in words, the score is 1 - 1/e.
SCALE = 0.07


def fold(text: str) -> str:
    """Lower case, with look-alike letters and digits as the letters they stand for."""
    return text.lower().translate(_FOLDING)


_FOLDING = str.maketrans(*LOOKALIKES)
_UNSPACED = re.compile(f"[{UNSPACED}]")


def _within(stem: str) -> set[str]:
    """The entries one letter shorter that match wherever a stem does."""
    if _UNSPACED.match(stem):
        return {stem[:-1], stem[1:]} - {""}
    return {stem[:-1]} if len(stem) > STEM_LETTERS[0] else set()


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, rows_per_label: int = 6000, seed: dict[str, float] | None = None,
) -> dict[str, float]:
    """Stems and their weights (0 to 1) from ``labels`` (``doc_id``, ``toxic``).

    At most ``rows_per_label`` toxic and as many other documents are read, chosen
    by a hash of their ids. All stems are kept that tell them apart; how many there can be follows from that number.
    Documents without text, label or id teach nothing. Shorter words are learned
    whole, and runs of letters where no spaces part words. Of stems that begin alike
    the longest stands for all that hardly occur without it; others give way to
    the shortest.
    """
    seed = SEED if seed is None else seed
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn(
        "hash", F.xxhash64("doc_id"))
    # Ranked in slices first, so the task that ranks a whole label reads only what the slices leave.
    for keys in (["toxic", F.pmod("hash", F.lit(SLICES))], ["toxic"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("hash", "doc_id"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= rows_per_label).drop("rank")
    chosen = chosen.select("doc_id", "toxic")
    folded = F.translate(F.lower("text"), *LOOKALIKES)
    words = F.array_distinct(F.split(folded, rf"(?:[^\p{{L}}]|[{UNSPACED}])+"))
    low, high = STEM_LETTERS
    starts = F.flatten(F.transform(
        F.filter(words, lambda w: F.length(w) >= low),
        lambda w: F.transform(F.sequence(F.lit(low), F.least(F.length(w), F.lit(high))), lambda n: F.substring(w, 1, n))))
    short = F.filter(words, lambda w: F.length(w).between(1, low - 1))
    pieces = F.filter(F.array_distinct(F.split(folded, f"[^{UNSPACED}]+")), lambda p: p != "")
    runs = F.flatten(F.transform(pieces, lambda p: F.flatten(F.transform(
        F.sequence(F.lit(RUN_LETTERS[0]), F.least(F.length(p), F.lit(RUN_LETTERS[1]))),
        lambda n: F.transform(F.sequence(F.lit(1), F.length(p) - n + 1), lambda i: F.substring(p, i, n))))))
    stems = F.concat(starts, short, runs)
    used = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "toxic", F.explode(F.array_distinct(stems)).alias("stem"))
    totals = {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return dict(seed)
    ratio = (F.col("hits") / toxic) / ((F.col("misses") + 0.5) / other)
    found = (used.groupBy("stem").agg(F.sum(F.col("toxic")).alias("hits"), F.sum(1 - F.col("toxic")).alias("misses"))
             .where(F.col("hits") >= max(3, 0.003 * toxic)).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
             .orderBy(F.desc("hits"), F.length("stem"), "stem").collect())
    hits = {r["stem"]: r["hits"] for r in found}
    vague = {part for stem in hits for part in _within(stem) if hits[stem] >= 0.95 * hits.get(part, math.inf)}
    weights = {r["stem"]: min(1.0, math.log(r["ratio"]) / math.log(500)) for r in found if r["stem"] not in vague} | seed
    shorter = lambda stem: any(part in weights or shorter(part) for part in _within(stem))
    return {stem: round(w, 4) for stem, w in sorted(weights.items()) if not shorter(stem)}


@lru_cache(4)
def _automaton(lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in exceptions:
        found.add_word(fold(phrase), (len(phrase), None, 1))
    for stem, weight in lexicon:
        borders = 0 if _UNSPACED.match(stem) else 1 if len(stem) >= STEM_LETTERS[0] else 2
        found.add_word(stem, (len(stem), weight, borders))
    found.make_automaton()
    return found


def _in_word(letter: str) -> bool:
    return letter.isalpha() and not _UNSPACED.match(letter)


def toxicity(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """The score of one text, from 0 to 1. A text without any stem, or null, has 0."""
    folded = fold(text or "")
    hits, harmless = [], []
    for last, (length, weight, borders) in automaton.iter(folded):
        start = last - length + 1
        if borders and start and _in_word(folded[start - 1]) or borders == 2 and _in_word(folded[last + 1:last + 2]):
            continue
        if weight is None:
            harmless.append((start, last))
        else:
            hits.append((start, last, weight))
    total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y in harmless)) if harmless else sum(w for *_, w in hits)
    return 1 - math.exp(-total / SCALE / math.sqrt(len(folded) / 6 + 10)) if total else 0.0


def score_documents(docs: DataFrame, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text. Repeated rows are kept; other columns are ignored."""
    entries = tuple(sorted(lexicon.items()))

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(entries, exceptions)
        for batch in it:
            scores = [toxicity(t, automaton) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, score double")
