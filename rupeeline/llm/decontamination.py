"""Finding benchmark passages in a corpus.

A benchmark item of n words is compared with every window of n words of each
document. Windows and items get a 64-bit SimHash of their five-word shingles; an
index over ``BLOCKS`` bit blocks finds every item within ``RADIUS`` bits of a window,
since two such fingerprints agree in some block up to one bit. Each pair found is
then measured exactly by the weighted share of common shingles. A shingle weighs
the less the more different items of the whole benchmark have it; one that no item
has weighs as much as the item's own do on average.

A window can only reach the similarity if that share of its own weight lies in
shingles that some item has. Running sums over the document tell so for all
windows at once, and only those that pass are fingerprinted.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeeline.llm.sharing import settled
from rupeeline.llm.textbytes import LETTERS, RollingHash, expand_ranges, lowered, scramble, text_blocks, word_spans

SHINGLE = 5
BLOCKS, BLOCK_BITS, RADIUS = 8, 8, 15
ITEMS_AT_ONCE = 100_000


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, bits, similarity): the best window for each item a document holds.

    Texts are compared in lower case by their words of letters and digits. Clean
    documents have no row. Items below five words are too short to tell a leak and
    match nothing, as do null and empty texts. The benchmark is sent to all tasks in
    parts of at most ``ITEMS_AT_ONCE`` items; the corpus is read once for each part.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    items = items.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)))
    shared = settled(items.select("part", "text").mapInArrow(_item_shingles, "part long, item long, shingle long")
                     .groupBy("shingle").agg(F.countDistinct("item").alias("holders"), F.collect_set("part").alias("parts")).where("holders > 1"))
    found = []
    for part in range(parts):
        holders = shared.where(F.array_contains("parts", F.lit(part).cast("long"))).select("shingle", "holders").toArrow()
        index = _ItemIndex(items.where(F.col("part") == part).collect(), holders, similarity)
        sent = docs.sparkSession.sparkContext.broadcast(index)
        found.append(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            lambda batches, sent=sent: sent.value.scan(batches),
            "doc_id long, item_id long, first_word long, n_words long, bits int, similarity double"))
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, with all their columns."""
    return docs.join(benchmark_passages(docs, benchmark, similarity).select("doc_id").distinct(), "doc_id", "left_anti")


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of lower-cased texts laid end to end, and each text's first word."""
    start, end, first = word_spans(data, ends, LETTERS)
    return RollingHash(data).of(start, end), first


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    count = max(0, len(words) - SHINGLE + 1)
    return scramble(sum(words[i:i + count] * np.uint64(0xC2B2AE3D27D4EB4F ** (i + 1) % 2**64) for i in range(SHINGLE))
                    if count else np.empty(0, np.uint64))


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's distinct shingles, with a hash of its words: items of equal words count as one."""
    for rows, data, ends in text_blocks(lowered(batches)):
        words, first = word_hashes(data, ends)
        for i, part in enumerate(rows.column("part").to_pylist()):
            own = words[first[i]:first[i + 1]]
            shingles = np.unique(shingle_hashes(own)).view(np.int64)
            item = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), x, np.int64)) for x in (part, item)] + [pa.array(shingles)],
                                             names=["part", "item", "shingle"])


class _ItemIndex:
    """Items by fingerprint. ``holders`` tells how many different items have a shingle, for those that several have."""

    def __init__(self, rows: list, holders: pa.Table, similarity: float):
        self.similarity = similarity
        texts = pa.array([r["text"] for r in rows], pa.large_string())
        table = pa.record_batch([texts], names=["text"])
        self.ids, self.sizes, shingles = [], [], []
        at = 0
        for _, data, ends in text_blocks(lowered([table])):
            words, first = word_hashes(data, ends)
            for i in range(len(ends) - 1):
                own = shingle_hashes(words[first[i]:first[i + 1]])
                if len(own):
                    self.ids.append(rows[at + i]["item_id"])
                    self.sizes.append(int(first[i + 1] - first[i]))
                    shingles.append(own)
            at += len(ends) - 1
        self.known = np.unique(np.concatenate(shingles)) if shingles else np.empty(0, np.uint64)
        self.weight = np.ones(len(self.known))  # a shingle that many items share says little
        if holders.num_rows:
            self.weight[np.searchsorted(self.known, holders["shingle"].to_numpy().view(np.uint64))] = 1 / holders["holders"].to_numpy()
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.known >> np.uint64(42)] = True
        self.bags = [Counter(s.tolist()) for s in shingles]
        self.sizes = np.array(self.sizes, np.int64)
        weights = [self.weight[np.searchsorted(self.known, s)] for s in shingles]
        self.usual = np.array([w.mean() for w in weights])  # what a shingle that no item has weighs beside this item
        self.prints = np.array([int(_fingerprints(_bit_sums(s, w)[-1:])[0]) for s, w in zip(shingles, weights)], np.uint64)
        self.lengths = np.unique(self.sizes)
        self.least = {int(n): self.usual[self.sizes == n].min() for n in self.lengths}
        self.tables = {int(n): self._blocks(np.flatnonzero(self.sizes == n)) for n in self.lengths}

    def where(self, shingles: np.ndarray) -> np.ndarray:
        """Place of each shingle among the items' shingles, or -1."""
        out = np.full(len(shingles), -1)
        maybe = np.flatnonzero(self.filter[shingles >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
        hit = self.known[at] == shingles[maybe] if len(self.known) else np.zeros(0, bool)
        out[maybe[hit]] = at[hit]
        return out

    def _blocks(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each block and value: items whose block has that value or one bit less or more, laid end to end."""
        near = np.r_[0, 1 << np.arange(BLOCK_BITS)]
        blocks = self.prints[items].view(np.uint8).reshape(-1, BLOCKS).astype(int)
        cell = ((np.arange(BLOCKS) << BLOCK_BITS)[None, :, None] | (blocks[:, :, None] ^ near)).ravel()
        order = np.argsort(cell, kind="stable")
        return (np.r_[0, np.cumsum(np.bincount(cell, minlength=BLOCKS << BLOCK_BITS))],
                np.repeat(items, BLOCKS * len(near))[order])

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "item_id", "first_word", "n_words", "bits", "similarity"]
        types = [pa.int64()] * 4 + [pa.int32(), pa.float64()]
        for rows, data, ends in text_blocks(lowered(batches)):
            if not len(data) or not len(self.known):
                continue
            words, first = word_hashes(data, ends)
            shingles = shingle_hashes(words)
            known = self.where(shingles) >= 0
            touched = np.unique(np.searchsorted(first, np.flatnonzero(known), "right") - 1)
            found = []
            for doc in touched.tolist():
                own = shingles[first[doc]:max(first[doc], first[doc + 1] - SHINGLE + 1)]
                found += [(rows.column("doc_id")[doc].as_py(), *hit) for hit in self.matches(own)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    def matches(self, own: np.ndarray) -> list[tuple]:
        """Best window of one document for each item in it."""
        place = self.where(own)
        known = place >= 0
        weight = np.zeros(len(own))
        weight[known] = self.weight[place[known]]
        shared, strange = (np.r_[0.0, np.cumsum(x)] for x in (weight, ~known))
        sums = None
        best: dict[int, tuple] = {}
        for size in self.lengths.tolist():
            width = min(size - SHINGLE + 1, len(own))  # a shorter document is one window
            start = np.arange(len(own) - width + 1)
            have, lack = (x[start + width] - x[start] for x in (shared, strange))
            near = (have > 1e-9) & (have >= self.similarity * (have + self.least[size] * lack) - 1e-9)
            start, have, lack = start[near], have[near], lack[near]
            if not width or not len(start):
                continue
            sums = sums or (_bit_sums(own, weight), _bit_sums(own, ~known))
            of_known, of_others = (x[start + width] - x[start] for x in sums)
            prints = _fingerprints(of_known + (have / (width - lack))[:, None] * of_others)
            where, items = self.tables[size]
            cell = ((np.arange(BLOCKS) << BLOCK_BITS) | prints.view(np.uint8).reshape(-1, BLOCKS).astype(int)).ravel()
            count = where[cell + 1] - where[cell]
            pairs = np.unique(np.stack([np.repeat(np.repeat(np.arange(len(start)), BLOCKS), count),
                                        items[expand_ranges(where[cell], count)]], 1), axis=0)
            bits = np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]])
            for (window, item), distance in zip(pairs[bits <= RADIUS].tolist(), bits[bits <= RADIUS].tolist()):
                at = int(start[window])
                measured = self._similarity(own[at:at + width], item)
                if measured >= self.similarity and measured > best.get(item, (0,) * 5)[4]:
                    best[item] = (self.ids[item], at, width + SHINGLE - 1, distance, measured)
        return list(best.values())

    def _similarity(self, window: np.ndarray, item: int) -> float:
        bag, other = Counter(window.tolist()), self.bags[item]
        keys = np.array([*(bag.keys() | other.keys())], np.uint64)
        place = self.where(keys)
        weight = dict(zip(keys.tolist(), np.where(place >= 0, self.weight[place], self.usual[item]).tolist()))
        common = sum(weight[k] * min(n, other[k]) for k, n in bag.items() if k in other)
        return common / sum(weight[k] * max(bag[k], other[k]) for k in weight)


def _bit_sums(shingles: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Running sums over the shingles, for each bit: the weight of those that have it less that of the others."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") * 2.0 - 1
    return np.vstack([np.zeros(64), np.cumsum(bits * weight[:, None], 0)])


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """A bit is set if shingles of over half the weight have it."""
    return np.packbits(sums > 1e-9, axis=1, bitorder="little").view(np.uint64).ravel()
