"""Near-copies of documents by SimHash, found through anchor points.

A fingerprint has a bit set where over half the hashes of its shingles have it,
so texts that share most shingles differ in few bits. To find all fingerprints
within ``MAX_BITS`` of each other without comparing all pairs, anchor points are
chosen that cover the space: two blocks of 23 bits each follow the binary Golay
code, whose words lie within 3 bits of every point, and the last 18 bits are left
free. Every fingerprint has one home anchor and is copied to each anchor within
the covering radius plus the allowed distance. Two fingerprints within that
distance then meet at the home anchor of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeeline.llm.components import connected_components
from rupeeline.llm.sharing import join_narrow, settled
from rupeeline.llm.textbytes import expand_ranges

SEED = 42
MAX_BITS = 2
CODE_BITS, RADIUS = 23, 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, read from the constant term


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every row's whole text.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words
    is one shingle; one without words, like a null text, has fingerprint zero.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = np.fromiter((simhash(t.as_py() or b"", words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, fingerprint long")


def simhash(text: bytes, words: int) -> int:
    found = text.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@cache
def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By the remainder of a 23-bit block: where its error patterns begin and how many there are; all patterns, their weights.

    A block less one of its patterns is a code word. Patterns have at most
    RADIUS + MAX_BITS bits, the lightest first.
    """
    sizes = range(RADIUS + MAX_BITS + 1)
    patterns = np.array([sum(1 << b for b in bits) for k in sizes for bits in combinations(range(CODE_BITS), k)])
    weights = np.bitwise_count(patterns).astype(np.int64)
    rest = _remainder(patterns)
    order = np.lexsort((weights, rest))
    count = np.bincount(rest, minlength=1 << 11)
    return np.cumsum(count) - count, count, patterns[order], weights[order]


def _remainder(blocks: np.ndarray) -> np.ndarray:
    """Remainders of the blocks, as polynomials over two elements, on division by the code's generator."""
    left = blocks.astype(np.int64)
    for bit in range(CODE_BITS - 1, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GENERATOR << (bit - 11)), left)
    return left


def anchor_points(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``prints``, anchor, whether it is the row's home) for all anchors in reach."""
    begin, count, patterns, weights = _code()
    row = np.arange(len(prints))
    anchor, spare = np.zeros(len(prints), np.int64), np.full(len(prints), MAX_BITS)
    for block in range(2):
        value = (prints[row] >> np.uint64(block * CODE_BITS) & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)
        rest = _remainder(value)
        pattern = expand_ranges(begin[rest], count[rest])
        back = np.repeat(np.arange(len(row)), count[rest])
        # Bits beyond the distance from a block to its nearest code word come out of what is allowed in all.
        left = spare[back] - np.maximum(weights[pattern] - RADIUS, 0)
        keep = left >= 0
        pattern, back = pattern[keep], back[keep]
        row, spare = row[back], left[keep]
        anchor = anchor[back] << CODE_BITS | (value[back] ^ patterns[pattern])
    home = np.zeros(len(row), bool)
    nearest = np.bitwise_count(_unfold(anchor) ^ (prints[row] & np.uint64((1 << 2 * CODE_BITS) - 1)))
    order = np.lexsort((nearest, row))
    home[order[np.r_[True, row[order][1:] != row[order][:-1]][:len(order)]]] = True
    return row, anchor, home


def _unfold(anchor: np.ndarray) -> np.ndarray:
    low, high = anchor >> CODE_BITS, anchor & ((1 << CODE_BITS) - 1)
    return (high << CODE_BITS | low).astype(np.uint64)


def near_copies(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints link at MAX_BITS or fewer differing bits; component_id is the
    smallest doc_id reachable over links. Documents with one fingerprint are
    handled as one, so large groups of copies cost nothing in the comparison.
    A null doc_id keeps its fingerprint but joins no component (null).
    """
    prints = settled(fingerprints(docs, words))
    classes = settled(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                values = part.column("fingerprint").to_numpy()
                row, anchor, home = anchor_points(values.view(np.uint64))
                ids = part.column("first_id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, values[row], ids[row], home)],
                                                 names=["anchor", "print", "id", "home"])

    placed = classes.mapInArrow(place, "anchor long, print long, id long, home boolean")
    at_home = placed.where("home").select("anchor", F.col("print").alias("home_print"), F.col("id").alias("home_id"))
    links = (placed.join(at_home, "anchor")
             .where((F.col("home_id") < F.col("id")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("home_print"))) <= MAX_BITS))
             .select(F.col("home_id").alias("a"), F.col("id").alias("b")))
    groups = connected_components(settled(links)).withColumnRenamed("node", "first_id")
    named = classes.join(groups, "first_id", "left").select("fingerprint", F.coalesce("component", "first_id").alias("component"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))


def keep_first_copies(docs: DataFrame, words: int = 3) -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their group of near-copies, with all their columns.

    Rows without an id are kept.
    """
    ids = settled(near_copies(docs, words).where("doc_id <> component_id").select("doc_id").distinct())
    return join_narrow(docs, ids, "doc_id", "left_anti")
