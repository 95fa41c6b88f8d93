"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

The models predict each byte of a word from the ``ORDER`` - 1 bytes before it.
Each class has counts of its own for the longest contexts. For shorter contexts
both share one set of backoff counts (in how many longer contexts a sequence
occurs), so an expression that is rare in either class is judged by what is known
of its parts and not by the size of the class. Counts cover all labelled texts
and are summed on the cluster; joins turn them into one table of log-likelihood
differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeeline.llm.sharing import join_narrow, settled
from rupeeline.llm.textbytes import LETTERS, RollingHash, expand_ranges, lowered, text_blocks, word_spans

ORDER = 6
DISCOUNT = 0.75
CALIBRATION_ROWS = 20_000


def _sequences(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word and its end: the last ORDER bytes up to there as a number, and the word's place.

    Words begin and end with a space; nothing of the word before counts.
    """
    size = end - start + 2
    text = np.full(int(size.sum()), 32, np.uint64)
    at = np.cumsum(size) - size
    text[expand_ranges(at + 1, size - 2)] = data[expand_ranges(start, size - 2)]
    word, depth = np.repeat(np.arange(len(size)), size), expand_ranges(np.zeros(len(size), int), size)
    packed = text.copy()
    for back in range(1, ORDER):
        packed[back:] |= np.where(depth[back:] >= back, text[:-back] << np.uint64(8 * back), np.uint64(0))
    keep = depth > 0
    return packed[keep].astype(np.int64), word[keep]


def _distinct_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Begin and end of each distinct word, and for all words which one it is and its text."""
    start, end, first = word_spans(data, ends, LETTERS)
    _, one, which = np.unique(RollingHash(data).of(start, end), return_index=True, return_inverse=True)
    return start[one], end[one], which, np.repeat(np.arange(len(ends) - 1), np.diff(first))


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, ends in text_blocks(lowered(batches)):
        start, end, which, doc = _distinct_words(data, ends)
        toxic = rows.column("toxic").to_numpy(zero_copy_only=False).astype(bool)[doc]
        packed, word = _sequences(data, start, end)
        keys, place = np.unique(packed, return_inverse=True)
        counts = [np.bincount(place, np.bincount(which[side], minlength=len(start))[word], len(keys)).astype(np.int64)
                  for side in (toxic, ~toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, counts)], names=["seq", "toxic", "plain"])


def _shared_backoff(sequences: DataFrame) -> DataFrame:
    """(seq, chance): how likely the last byte of each sequence of ORDER - 1 bytes is after the others, for both classes."""
    tail = lambda n: F.col("seq").bitwiseAND(F.lit((1 << 8 * n) - 1))
    context = F.shiftright("seq", 8)
    levels = {}
    for n in range(ORDER - 1, 0, -1):
        sequences = sequences.groupBy(tail(n).alias("seq")).agg(F.count("*").alias("n"))
        levels[n] = sequences = settled(sequences)
    chance = levels[1].crossJoin(levels[1].agg(F.sum("n").alias("all"))).select("seq", (F.col("n") / F.col("all")).alias("chance"))
    for n in range(2, ORDER):
        level = levels[n].withColumn("context", context)
        sums = level.groupBy("context").agg(F.sum("n").alias("all"), F.count("*").alias("kinds"))
        shorter = chance.select(F.col("seq").alias("short"), F.col("chance").alias("below"))
        chance = (level.join(sums, "context").withColumn("short", tail(n - 1)).join(shorter, "short")
                  .select("seq", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("below")) / F.col("all")).alias("chance")))
    return chance


class ToxicityModel:
    """Log-likelihood differences of all counted sequences, and the curve from mean difference to score.

    The table grows with the number of distinct sequences, at 12 bytes each, so rare
    expressions keep their values. It is sent to all tasks.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.float32)
        self.curve = None

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Value of each key, or NaN for those not in the table."""
        if not len(self.keys):
            return np.full(len(keys), np.nan, np.float32)
        keys, place = np.unique(keys, return_inverse=True)  # a search in order stays in the cache
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], np.float32(np.nan))[place]

    def features(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each text: mean log-likelihood difference per byte, and that of its words that lean to the toxic model."""
        n = len(ends) - 1
        start, end, which, doc = _distinct_words(data, ends)
        packed, word = _sequences(data, start, end)
        found = self._look_up(packed)
        unseen = np.isnan(found)
        found[unseen] = np.nan_to_num(self._look_up(-1 - (packed[unseen] >> 8)))
        score = np.bincount(word, found, len(start))[which]
        length = (end - start + 1)[which]
        total = np.bincount(doc, score, n)
        strong = np.bincount(doc, np.maximum(score - 2, 0), n)
        return np.column_stack([total / np.maximum(np.bincount(doc, length, n), 1), np.log1p(strong),
                                strong / np.maximum(np.bincount(doc, minlength=n), 1)])

    def calibrate(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Fits the chance of label 1 to the features (logistic, by Newton's method)."""
        if not len(toxic):
            return
        center, scale = features.mean(0), features.std(0) + 1e-6
        rows = np.column_stack([np.ones(len(features)), (features - center) / scale])
        weights = np.zeros(rows.shape[1])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope = rows.T @ (toxic - chance) - 0.1 * weights
            weights = weights + np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(weights)), slope)
        self.curve = center, scale, weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance that each text is toxic; 0 for all if there were no labels to learn from."""
        if self.curve is None:
            return np.zeros(len(features))
        center, scale, weights = self.curve
        return 1 / (1 + np.exp(-np.clip(weights[0] + (features - center) / scale @ weights[1:], -30, 30)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> ToxicityModel:
    """Learns from the texts of ``labels(doc_id, toxic)``; rows with a null label are left out.

    Four fifths of the labelled texts, all of them, are counted. Of the other fifth, at most
    ``calibration_rows`` with the lowest hash of their id fit the curve from log-likelihoods to scores.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("toxic") > 0).alias("toxic")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    fold = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(5))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = settled(join_narrow(texts, labels.where(fold > 0), "doc_id")
                     .mapInArrow(_count_sequences, "seq long, toxic long, plain long")
                     .groupBy("seq").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")))
    context = F.shiftright("seq", 8)
    sums = settled(counts.groupBy(context.alias("context")).agg(*[
        column for side in ("toxic", "plain") for column in
        (F.sum(side).alias(f"{side}_all"), F.count(F.when(F.col(side) > 0, 1)).alias(f"{side}_kinds"))]))
    left = lambda side: F.when(F.col(f"{side}_all") > 0, DISCOUNT * F.col(f"{side}_kinds") / F.col(f"{side}_all")).otherwise(1.0)
    own = lambda side: F.when(F.col(side) > 0, (F.col(side) - DISCOUNT) / F.col(f"{side}_all")).otherwise(0.0)
    chance = lambda side: F.log(own(side) + left(side) * F.col("chance"))
    shared = _shared_backoff(counts).withColumnRenamed("seq", "short")
    seen = (counts.withColumn("context", context).withColumn("short", F.col("seq").bitwiseAND(F.lit((1 << 8 * (ORDER - 1)) - 1)))
            .join(sums, "context").join(shared, "short")
            .select(F.col("seq").alias("key"), (chance("toxic") - chance("plain")).cast("float").alias("value")))
    unseen = sums.select((-1 - F.col("context")).alias("key"), (F.log(left("toxic")) - F.log(left("plain"))).cast("float").alias("value"))
    table = seen.union(unseen).toArrow()
    model = ToxicityModel(table["key"].to_numpy(), table["value"].to_numpy())
    chosen = labels.where(fold == 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(calibration_rows)
    found = _scan(texts.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"), "array<double>", model,
                  lambda sent, x: pa.array(list(x), pa.list_(pa.float64()))).join(F.broadcast(chosen), "doc_id").toPandas()
    found = found.sort_values("doc_id")
    model.calibrate(np.vstack(found["value"]) if len(found) else np.empty((0, 3)), found["toxic"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: 0 to 1, higher for text likelier to be toxic. Null text counts as empty."""
    return _scan(docs, "double", model, lambda sent, x: pa.array(sent.score(x))).withColumnRenamed("value", "score")


def _scan(docs: DataFrame, kind: str, model: ToxicityModel, values) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(lowered(batches)):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), values(sent.value, sent.value.features(data, ends))],
                                             names=["doc_id", "value"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, f"doc_id long, value {kind}")
