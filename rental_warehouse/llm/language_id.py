"""Language identification by a convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a fixed-length window;
the largest response of each filter feeds a softmax over the languages. The
network is trained in numpy on a bounded sample of labelled documents. A text is
cut into windows from its beginning to its end, and the probabilities of all
windows, weighted by their bytes, give the language and the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SLICES = 64


@dataclass
class ByteNetwork:
    """``kernels`` holds for each width an array (offset, byte, filter); byte 0 pads the last window."""

    languages: list[str]
    kernels: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        kernels = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        features = FILTERS * len(WIDTHS)
        weights = rng.normal(0, 0.2, (features, len(languages))).astype(np.float32)
        return cls(languages, kernels, np.zeros(features, np.float32), weights, np.zeros(len(languages), np.float32))

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each window (rows of bytes), and where it is."""
        top, at = [], []
        for kernel in self.kernels:
            width, length = len(kernel), windows.shape[1] - len(kernel) + 1
            sums = kernel[0][windows[:, :length]]
            for i in range(1, width):
                sums += kernel[i][windows[:, i:i + length]]
            where = sums.argmax(1)
            at.append(where)
            top.append(np.take_along_axis(sums, where[:, None], 1)[:, 0])
        return np.hstack(top), np.hstack(at)

    def probabilities(self, top: np.ndarray) -> np.ndarray:
        raw = np.maximum(top + self.bias, 0) @ self.weights + self.offset
        raw = np.exp(raw - raw.max(1, keepdims=True))
        return raw / raw.sum(1, keepdims=True)

    def pair_tables(self) -> list[list[tuple[int, np.ndarray]]]:
        """The kernels summed for pairs of bytes, which halves the look-ups when many windows are scored."""
        first, second = np.divmod(np.arange(65536), 256)
        return [[(i, k[i][first] + k[i + 1][second]) if i + 1 < len(k) else (i, k[i]) for i in range(0, len(k), 2)]
                for k in self.kernels]

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int, seed: int, rate: float = 0.01) -> None:
        """Adam over mini-batches; only the byte positions with the largest responses get a gradient."""
        rng = np.random.default_rng(seed)
        values = [*self.kernels, self.bias, self.weights, self.offset]
        means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
                x, y, n = windows[rows], labels[rows], len(rows)
                top, at = self.responses(x)
                error = self.probabilities(top)
                error[np.arange(n), y] -= 1
                error /= n
                open_ = top + self.bias > 0
                back = (error @ self.weights.T) * open_
                slopes = []
                for k, kernel in enumerate(self.kernels):
                    part = slice(k * FILTERS, (k + 1) * FILTERS)
                    slope = np.zeros_like(kernel)
                    for i in range(len(kernel)):
                        np.add.at(slope[i], (np.take_along_axis(x, at[:, part] + i, 1), np.arange(FILTERS)), back[:, part])
                    slopes.append(slope)
                slopes += [back.sum(0), np.maximum(top + self.bias, 0).T @ error + 1e-4 * self.weights, error.sum(0)]
                step += 1
                for v, m, s, g in zip(values, means, squares, slopes):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)


def windows_of(text: str) -> np.ndarray:
    """The bytes of a whole text as rows of fixed length; the last one is padded."""
    raw = np.frombuffer(text.encode(), np.uint8)
    out = np.zeros((-(-len(raw) // WINDOW), WINDOW), np.uint8)
    out.reshape(-1)[:len(raw)] = raw
    return out


def learn_languages(
    docs: DataFrame, rows_per_language: int = 300, rounds: int = 6, seed: int = 7,
) -> ByteNetwork | None:
    """A network trained on the ``text`` and ``lang`` of ``docs``, or None if no row has both.

    At most ``rows_per_language`` different texts of each language are used, those
    with the smallest hashes, each as a whole.
    Copies count once, so a text that fills a third of the corpus is one example.
    """
    labelled = docs.select("text", "lang").where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").withColumn("hash", F.xxhash64("text"))
    # Hashes are ranked in slices first, so the task that ranks a whole language reads only what the slices leave.
    texts = labelled.select("lang", "hash").distinct()
    for keys in (["lang", F.pmod("hash", F.lit(SLICES))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
        texts = texts.withColumn("rank", rank).where(F.col("rank") <= rows_per_language).drop("rank")
    sample = (labelled.join(F.broadcast(texts), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))
              .orderBy("lang", "hash").select("lang", "text").collect())
    if not sample:
        return None
    languages = sorted({r["lang"] for r in sample})
    cut = [windows_of(r["text"]) for r in sample]
    labels = np.repeat([languages.index(r["lang"]) for r in sample], [len(w) for w in cut])
    network = ByteNetwork.fresh(languages, seed)
    network.train(np.concatenate(cut), labels, rounds, seed)
    return network


class Classifier:
    """Scores texts in batches of windows that fit the processor's caches."""

    def __init__(self, network: ByteNetwork, windows_at_once: int = 64):
        self.network, self.tables, self.at_once = network, network.pair_tables(), windows_at_once

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for i in range(0, len(windows), self.at_once):
            part = windows[i:i + self.at_once]
            pairs = part[:, :-1].astype(np.int32) << 8 | part[:, 1:]
            top = []
            for kernel, parts in zip(self.network.kernels, self.tables):
                length, sums = WINDOW - len(kernel) + 1, None
                for at, table in parts:
                    each = np.take(table, (pairs if len(table) > 256 else part)[:, at:at + length], axis=0)
                    sums = each if sums is None else np.add(sums, each, out=sums)
                top.append(sums.max(1))
            out.append(self.network.probabilities(np.hstack(top)))
        return np.concatenate(out) if out else np.zeros((0, len(self.network.languages)))

    def classify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text; texts without a letter are undetermined, with score 0."""
        out: list[tuple[str, float]] = []
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        answers = {}
        for i in range(0, len(known), 256):
            group = known[i:i + 256]
            cut = [windows_of(texts[k]) for k in group]
            windows = np.concatenate(cut)
            weight = np.count_nonzero(windows, axis=1)[:, None]
            starts = np.cumsum([0, *map(len, cut[:-1])])
            total = np.add.reduceat(self.window_probabilities(windows) * weight, starts)
            total /= total.sum(1, keepdims=True)
            best = total.argmax(1)
            answers |= {k: (self.network.languages[b], float(min(1, p[b]))) for k, b, p in zip(group, best, total)}
        for i in range(len(texts)):
            out.append(answers.get(i, (UNDETERMINED, 0.0)))
        return out


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """All columns of ``docs`` with a last one, ``language``: a struct of ``lang_pred`` and ``score``.

    Only the text is looked at. A null text, one without a letter, and any text
    if there is no network, is ``und`` with score 0. An input column that is
    itself called ``language`` is replaced.
    """
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(shared.value) if shared.value else None
        for part in texts:
            found = classifier.classify(part.tolist()) if classifier else [(UNDETERMINED, 0.0)] * len(part)
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    shared = docs.sparkSession.sparkContext.broadcast(network)  # some 150 kB, whatever the corpus
    return docs.withColumn("language", F.pandas_udf(predict, "lang_pred string, score double")("text"))


def keep_identified(docs: DataFrame, network: ByteNetwork | None, least_score: float = 0.4) -> DataFrame:
    """The documents in which one of the learned languages has at least ``least_score``.

    Without a network nothing tells languages apart, and all documents that hold a letter are kept.
    """
    if network is None:
        return docs.where(r"text RLIKE '\\p{L}'")
    found = identify_languages(docs.select(F.struct("*").alias("row"), "text"), network)
    return found.where((F.col("language.lang_pred") != UNDETERMINED) & (F.col("language.score") >= least_score)).select("row.*")
