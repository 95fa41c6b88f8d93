"""A text-quality classifier learned from trusted good documents and unlabelled web text.

No document is taken as bad. The classifier minimises the non-negative unbiased
risk: the error on good documents, plus the error of calling unlabelled text bad
less the share that good documents cause there, held at zero or more so that the
network cannot gain by fitting noise. The share of good text in the unlabelled
(the class prior) is estimated from the scores of a first classifier that tells
good documents from unlabelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeeline.llm.textbytes import VISIBLE, RollingHash, text_blocks, word_spans

SAMPLE_ROWS = 20_000
HIDDEN, STEPS, RATE, BLUR = 24, 300, 0.02, 0.3

_MARKS = b".,;:!?'\"()-"
_KINDS = np.array([0 if b in b" \t\v\f\r" else 1 if b == 10 else 2 if 97 <= b < 123 else 3 if 65 <= b < 91 else 4 if 48 <= b < 58
                   else 5 if b >= 128 else 6 if b in _MARKS else 7 for b in range(256)])


def text_features(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of numbers for each text: sizes, shares of character kinds, and how much it repeats itself."""
    n, size = len(ends) - 1, np.diff(ends)
    kinds = np.bincount(np.repeat(np.arange(n) * 8, size) + _KINDS[data], minlength=n * 8).reshape(n, 8)
    start, end, first = word_spans(data, ends, VISIBLE)
    words = np.diff(first)
    doc = np.repeat(np.arange(n), words)
    hashes = RollingHash(data).of(start, end)
    own = np.ones(len(start), bool)  # whether a word is its text's first, and so has no word before it
    own[1:] = doc[1:] != doc[:-1]
    again = np.r_[False, hashes[1:] == hashes[:-1]][:len(hashes)] & ~own
    salted = hashes ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, seen = np.unique(salted, return_index=True)
    pairs = np.unique((salted[1:] * np.uint64(3) + salted[:-1])[~own[1:]], return_index=True)[1] if len(salted) > 1 else np.empty(0, int)
    pair_doc = doc[1:][~own[1:]][pairs] if len(salted) > 1 else pairs
    last = _KINDS[data[end - 1]]
    per = np.maximum(words, 1)
    count = lambda rows: np.bincount(rows, minlength=n)
    return np.column_stack([
        np.log1p(size), np.log1p(words), np.bincount(doc, end - start, n) / per / 10, kinds / np.maximum(size, 1)[:, None],
        count(doc[again]) / per, count(doc[seen]) / per, count(pair_doc) / per, count(doc[last == 7]) / per,
        count(doc[end - start == 1]) / per, kinds[:, 3] / np.maximum(kinds[:, 2] + kinds[:, 3], 1), words == 0])


class PositiveUnlabelledModel:
    """A small network over ``text_features``; ``prior`` is the estimated share of good text."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, seed: int = 0):
        self.prior, self.weights = 0.5, None
        if not len(good) or not len(unlabelled):
            return
        both = np.vstack([good, unlabelled])
        self.center, self.scale = both.mean(0), both.std(0) + 1e-6
        good, unlabelled = self._scaled(good), self._scaled(unlabelled)
        self._fit(good, unlabelled, None, seed)
        self.prior = self._estimate_prior(self._margin(good)[0], self._margin(unlabelled)[0])
        self._fit(good, unlabelled, self.prior, seed + 1)

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.center) / self.scale, -8, 8)

    def _margin(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner, bias, outer, last = self.weights
        hidden = np.tanh(rows @ inner + bias)
        return hidden @ outer + last[0], hidden

    @staticmethod
    def _estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
        """The smallest ratio, over all score limits, of unlabelled to good rows above the limit.

        Good text scores alike wherever it lies, so the unlabelled share above any limit is at
        least the prior times the good share. Limits with under a tenth of the good rows are too noisy.
        """
        limits = np.quantile(good, np.linspace(0, 0.9, 181))
        above = lambda rows: 1 - np.searchsorted(np.sort(rows), limits) / len(rows)
        slack = np.sqrt(np.log(20) / 2 / len(unlabelled)) + np.sqrt(np.log(20) / 2 / len(good))
        best = int(np.argmin((above(unlabelled) + slack) / above(good)))
        return float(np.clip((above(unlabelled) / above(good))[best], 0.02, 0.98))

    def _fit(self, good: np.ndarray, unlabelled: np.ndarray, prior: float | None, seed: int) -> None:
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, 0.3, (good.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.3, HIDDEN), np.zeros(1)]
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        for step in range(1, STEPS + 1):
            g, u = draw.integers(0, len(good), 4096), draw.integers(0, len(unlabelled), 4096)
            rows = np.vstack([good[g], unlabelled[u]])
            rows += draw.normal(0, BLUR, rows.shape)  # few samples must not be learned by heart
            margin, hidden = self._margin(rows)
            up = logistic(margin) / 4096
            if prior is None:
                slope = np.r_[up[:4096] - 1 / 4096, up[4096:]]
            else:
                loss_as_bad = np.logaddexp(0, margin)
                negative_risk = loss_as_bad[4096:].mean() - prior * loss_as_bad[:4096].mean()
                bad_part = np.r_[-prior * up[:4096], up[4096:]]
                slope = np.r_[prior * (up[:4096] - 1 / 4096), np.zeros(4096)] + bad_part if negative_risk >= 0 else -bad_part
            back = np.outer(slope, self.weights[2]) * (1 - hidden ** 2)
            for i, grad in enumerate((rows.T @ back, back.sum(0), hidden.T @ slope, np.array([slope.sum()]))):
                grad = grad + 1e-4 * self.weights[i]
                mean[i] = 0.9 * mean[i] + 0.1 * grad
                square[i] = 0.99 * square[i] + 0.01 * grad ** 2
                self.weights[i] = self.weights[i] - RATE * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance that each text is good; 0.5 for all if there was nothing to learn from."""
        if self.weights is None:
            return np.full(len(features), 0.5)
        return 1 / (1 + np.exp(-np.clip(self._margin(self._scaled(features))[0], -30, 30)))


def _scan(docs: DataFrame, kind: str, values) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), values(text_features(data, ends))], names=["doc_id", "value"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, f"doc_id long, value {kind}")


def fit_quality_model(docs: DataFrame, good: DataFrame, sample_rows: int = SAMPLE_ROWS) -> PositiveUnlabelledModel:
    """Learns from the texts of ``good(doc_id)`` and of all ``docs`` as unlabelled text.

    Each side is a sample of at most ``sample_rows`` documents with the lowest hash
    of their id, so the work on the driver does not grow with the corpus.
    """
    lowest = lambda ids: ids.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    chosen = lowest(good).withColumn("good", F.lit(True)).union(lowest(docs).withColumn("good", F.lit(False)))
    chosen = chosen.groupBy("doc_id").agg(F.max("good").alias("good"), F.min("good").alias("only_good"))
    found = _scan(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"), "array<double>",
                  lambda x: pa.array(list(x), pa.list_(pa.float64()))).join(F.broadcast(chosen), "doc_id").toPandas()
    found = found.sort_values("doc_id")
    rows = np.vstack(found["value"]) if len(found) else np.empty((0, 1))
    return PositiveUnlabelledModel(rows[found["good"].to_numpy(bool)], rows[~found["only_good"].to_numpy(bool)])


def score_quality(docs: DataFrame, model: PositiveUnlabelledModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: 0 to 1, higher for better text. Null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return _scan(docs, "double", lambda x: pa.array(sent.value.score(x))).withColumnRenamed("value", "score")


def keep_good(docs: DataFrame, model: PositiveUnlabelledModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(batches):
            yield rows.filter(pa.array(sent.value.score(text_features(data, ends)) >= least))
    return docs.mapInArrow(keep, docs.schema)
