"""Near-duplicate vectors through the order of their nearest reference points.

Some vectors serve as reference points. Each vector is described by those few of them
that lie closest; similar vectors have mostly the same ones. The number of reference
points follows the number of vectors, so that lists stay short. The index has one list for each pair of pivots, so two vectors that share two or
more pivots meet in a list, where their cosine is computed. A link is counted only
in the list of the two lowest pivots that both share, hence once. Vectors of different
lengths have pivots and lists of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeeline.llm.components import connected_components
from rupeeline.llm.sharing import settled

LEAST_PIVOTS, LEAST_NEAREST = 64, 6
LIST_ROWS = 2_000
TILE = 2_000
PAIRS_AT_ONCE = 100_000


def pivots_for(vectors: int) -> tuple[int, int]:
    """How many pivots so many vectors need for lists of about ``LIST_ROWS``, and how many of them describe a vector.

    More pivots lie closer together, so more of them are needed to find the same share of the links.
    """
    pivots, nearest = LEAST_PIVOTS, LEAST_NEAREST
    while vectors * comb(nearest, 2) > LIST_ROWS * comb(pivots, 2):
        pivots *= 2
        nearest = LEAST_NEAREST + round(log2(pivots / LEAST_PIVOTS) / 1.5)
    return pivots, nearest


def _unit(batch: pa.RecordBatch, size: int) -> np.ndarray:
    rows = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    return rows / np.sqrt((rows / np.abs(rows).max(1)[:, None]) ** 2 @ np.ones(size))[:, None] / np.abs(rows).max(1)[:, None]


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors(vec_id, embedding)``.

    n_links counts the other vectors at ``cosine`` or more; component_id is the smallest
    vec_id reachable over links, and kept marks the rows that bear it. Vectors that are
    null, empty or zero, or hold null or non-finite values, have no links; neither do
    two vectors of different lengths. Equal vectors are compared as one and counted as
    many. On random pairs at a cosine of 0.90 the index finds over 99 % with 64 pivots and
    98 % with 4,096; no pair below the limit is ever linked.
    """
    value = F.col("embedding")
    usable = F.size(value) > 0
    usable &= ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = settled(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, value).alias("embedding"))
                   .select("vec_id", "embedding", F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2")))
    good = rows.where("embedding is not null and vec_id is not null")
    classes = settled(good.groupBy(F.size("embedding").alias("size"), "k1", "k2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    pivots = _choose_pivots(classes)
    cells = _lists(classes, pivots, {})
    long_lists = {(r["size"], r["list"]): r["count"] for r in cells.groupBy("size", "list").count().where(f"count > {TILE}").collect()}
    found = settled(_lists(classes, pivots, long_lists).groupBy("size", "list", "tile").applyInArrow(
        lambda key, group: _links(*(k.as_py() for k in key[:2]), len(pivots[key[0].as_py()][0]), group, cosine), "id long, links long, root long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = classes.select("k1", "k2", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
    n = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    whole = F.col("vec_id").isNotNull()
    return (rows.select("vec_id", "k1", "k2").join(named, ["k1", "k2"], "left")
            .select("vec_id", F.when(whole, n).otherwise(0).cast("long").alias("n_links"),
                    F.when(whole, F.coalesce("component", "id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _choose_pivots(classes: DataFrame) -> dict[int, tuple[np.ndarray, int]]:
    """For each length of vectors: its pivots, those with the lowest hash, and how many of them describe a vector."""
    needed = {r["size"]: pivots_for(r["count"]) for r in classes.groupBy("size").count().collect()}
    chosen = {}
    for size, (pivots, nearest) in needed.items():
        sample = (classes.where(F.col("size") == size).orderBy(F.xxhash64("k1", "k2"), "id").limit(pivots)
                  .select("embedding").toArrow().combine_chunks().to_batches())
        points = _unit(sample[0], size)
        chosen[size] = points, min(nearest, len(points))
    return chosen


def _lists(classes: DataFrame, pivots: dict[int, tuple[np.ndarray, int]], long_lists: dict[tuple[int, int], int]) -> DataFrame:
    """Every vector once for each list it is in; in a list of very many, once for each pair of tiles that needs it."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                alike = whole.filter(pa.array(sizes == size))
                for at in range(0, alike.num_rows, 1_000):
                    yield place_alike(alike.slice(at, 1_000), size)

    def place_alike(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
        points, depth = pivots[size]
        pairs = list(combinations(range(depth), 2)) or [(0, 0)]
        rows = _unit(batch, size)
        near = np.sort(np.argpartition(-(rows @ points.T), depth - 1, axis=1)[:, :depth], axis=1).astype(np.int32)
        cell = np.stack([near[:, a].astype(np.int64) * len(points) + near[:, b] for a, b in pairs], 1).ravel()
        row = np.repeat(np.arange(len(rows)), len(pairs))
        tile, side = np.full(len(cell), -1), np.zeros(len(cell), int)
        long_here = [number for length, number in long_lists if length == size]
        if long_here and (many := np.isin(cell, long_here)).any():
            extra = []
            ids = batch.column("id").to_numpy()
            for i in np.flatnonzero(many):
                tiles = -(-long_lists[size, int(cell[i])] // TILE)
                own = int(ids[row[i]] * 0x9E3779B1 % (2**32)) * tiles >> 32
                extra += [(cell[i], row[i], min(own, t) * tiles + max(own, t), own) for t in range(tiles)]
            more = np.array(extra)
            cell, row, tile, side = (np.r_[x[~many], y] for x, y in zip((cell, row, tile, side), more.T))
        described = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, depth, dtype=np.int32)), pa.array(near.ravel()))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(cell), size)), pa.array(cell), pa.array(tile), pa.array(side), batch.column("id").take(pa.array(row)),
             batch.column("copies").take(pa.array(row)), described.take(pa.array(row)), batch.column("embedding").take(pa.array(row))],
            names=["size", "list", "tile", "side", "id", "copies", "near", "embedding"])

    kind = classes.schema["embedding"].dataType.simpleString()
    return classes.select("size", "id", "copies", "embedding").mapInArrow(
        place, f"size long, list long, tile long, side long, id long, copies long, near array<int>, embedding {kind}")


def _links(size: int, number: int, n_pivots: int, table: pa.Table, cosine: float) -> pa.Table:
    """Links within one list, or between two tiles of it: for each vector how many, and the lowest id it hangs together with."""
    batch = table.combine_chunks().to_batches()[0]
    rows, ids, copies, side = _unit(batch, size), *(batch.column(c).to_numpy() for c in ("id", "copies", "side"))
    near = batch.column("near").flatten().to_numpy().reshape(len(rows), -1)
    low, high = divmod(number, n_pivots)
    left, right = [np.empty(0, int)], [np.empty(0, int)]
    apart = len(np.unique(side)) > 1  # links inside a tile are found where it meets itself
    for at in range(0, len(rows), TILE):
        i, j = np.nonzero(rows[at:at + TILE] @ rows.T >= cosine)
        i += at
        keep = (i < j) & ((side[i] != side[j]) if apart else True)
        i, j = i[keep], j[keep]
        for part in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[part:part + PAIRS_AT_ONCE], j[part:part + PAIRS_AT_ONCE]
            shared = (near[a][:, :, None] == near[b][:, None, :]).any(2)
            owned = (shared & (near[a] < high)).sum(1) == (low != high)  # no lower pivot than this list's is shared
            left.append(a[owned])
            right.append(b[owned])
    i, j = np.concatenate(left), np.concatenate(right)
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
    hit = links > 0
    return pa.table([ids[hit], links[hit].astype(np.int64), root[hit]], names=["id", "links", "root"])
