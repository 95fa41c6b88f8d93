"""Ranked lexical search: the best documents for each of many queries, through a frequent-pattern tree of documents.

A first pass reduces each document to its length and the counts of those terms that some
query has, and takes the statistics of the corpus from them. In the second pass each task
orders these terms by how many documents have them, the most frequent first, and sorts its
documents accordingly: documents that begin with the same terms share a path of a tree.
A subtree is known by the largest count of each term and the smallest length factor in it,
which bound every score below. The tree is walked depth first, the most promising child
before the others, for those queries only whose best documents so far the bound can still beat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rupeeline.llm.sharing import settled
from rupeeline.llm.textbytes import LETTERS, RollingHash, expand_ranges, text_blocks, word_spans

QUERY_BYTES = 64 << 20
LEAF_ROWS = 64
TREE_TERMS = 2_000_000

# Terms are compared in lower case, but only A to Z have one.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each row of ``queries(item_id, text)``.

    A term is a run of ASCII letters, digits and other characters beyond ASCII. It weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))), where df of the N documents with any term have it. A document
    with n of all L terms scores, for each term of the query, w (1000000000 tf div (1000 tf + 12 m)) with
    m = 75 + (25 n N) div L. Documents that score 0 are left out; equal scores rank by doc_id, null last.
    Queries of one item_id count as one text, null texts as empty, and repeated documents each for themselves.

    The terms of the queries are sent to all tasks, in parts of about ``QUERY_BYTES`` of text; the
    documents are read once for each part.
    """
    texts = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // QUERY_BYTES))
    found = None
    for part in range(parts):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        best = _search(docs, _Queries(rows), top)
        found = best if found is None else found.union(best)
    first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, queries: _Queries, top: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(queries.terms)
    counted = settled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _count_terms(batches, sent.value), "doc_id long, n long, terms array<int>, counts array<int>"))
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    queries.weigh(n_docs, n_terms or 1, holders["term"].to_numpy(), holders["count"].to_numpy(), top)
    ready = context.broadcast(queries)
    return counted.where(F.size("terms") > 0).mapInArrow(lambda batches: ready.value.search(batches), "item_id long, doc_id long, score long")


def _terms(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of texts laid end to end, and each text's first term."""
    start, end, first = word_spans(data, ends, LETTERS)
    return RollingHash(LOWER[data]).of(start, end), first


def _count_terms(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of terms of each document, and which of the known ones it has how often."""
    maybe = np.zeros(1 << 20, bool)
    maybe[known >> np.uint64(44)] = True
    for rows, data, ends in text_blocks(batches):
        terms, first = _terms(data, ends)
        at = np.flatnonzero(maybe[terms >> np.uint64(44)])
        place = np.minimum(np.searchsorted(known, terms[at]), max(0, len(known) - 1))
        hit = known[place] == terms[at] if len(known) else np.zeros(0, bool)
        doc = np.searchsorted(first, at[hit], "right") - 1
        keys, counts = np.unique(doc * max(1, len(known)) + place[hit], return_counts=True)
        doc, term = np.divmod(keys, max(1, len(known)))
        where = pa.array(np.searchsorted(doc, np.arange(rows.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(where, pa.array(term.astype(np.int32))),
            pa.ListArray.from_arrays(where, pa.array(counts.astype(np.int32)))], names=["doc_id", "n", "terms", "counts"])


class _Queries:
    """The terms of all queries, laid end to end, and what the corpus says of them."""

    def __init__(self, rows: pa.Table) -> None:
        items = rows["item_id"].to_pylist()
        self.items = sorted(set(items), key=lambda x: (x is None, x))
        number = {item: i for i, item in enumerate(self.items)}
        hashes, owner, at = [], [], 0
        for batch in rows.to_batches():
            for part, data, ends in text_blocks(iter([batch])):
                terms, first = _terms(data, ends)
                hashes.append(terms)
                owner.append(np.repeat([number[items[at + i]] for i in range(part.num_rows)], np.diff(first)))
                at += part.num_rows
        self.terms, place = np.unique(np.concatenate(hashes or [np.empty(0, np.uint64)]), return_inverse=True)
        pairs, self.repeats = np.unique(np.concatenate(owner or [np.empty(0, int)]).astype(np.int64) * max(1, len(self.terms)) + place, return_counts=True)
        self.owner, self.term = np.divmod(pairs, max(1, len(self.terms)))

    def weigh(self, n_docs: int, n_terms: int, term: np.ndarray, holders: np.ndarray, top: int) -> None:
        self.n_docs, self.n_terms, self.top = n_docs, n_terms, top
        held = np.zeros(len(self.terms), np.int64)
        held[term] = holders
        self.weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
        self.order = np.empty(len(held), np.int64)  # place of each term, the most frequent first
        self.order[np.lexsort((np.arange(len(held)), -held))] = np.arange(len(held))

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents among those of one task for each query, from trees of at most about ``TREE_TERMS`` terms."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > TREE_TERMS:
                yield _Tree(self, held).search()
                held, size = [], 0
        if size:
            yield _Tree(self, held).search()


class _Tree:
    """Documents sorted by their terms in order of frequency; a subtree is a range of them that begins alike."""

    def __init__(self, queries: _Queries, batches: list[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(batches).combine_chunks()
        terms, counts = rows["terms"].chunk(0), rows["counts"].chunk(0)
        sizes = np.diff(terms.offsets.to_numpy())
        place = queries.order[terms.flatten().to_numpy()]
        within = np.lexsort((place, np.repeat(np.arange(len(sizes)), sizes)))
        place, starts = place[within], np.cumsum(sizes) - sizes
        keys = place.astype(">u4").tobytes()
        path = np.array(sorted(range(len(sizes)), key=lambda i: keys[4 * starts[i]:4 * (starts[i] + sizes[i])]))
        entries = expand_ranges(starts[path], sizes[path])
        self.path = place[entries]
        self.counts = counts.flatten().to_numpy().astype(np.int64)[within][entries]
        self.where = np.r_[0, np.cumsum(sizes[path])]
        self.m = (75 + 25 * rows["n"].to_numpy()[path] * queries.n_docs // queries.n_terms).astype(np.int64)
        self.ids = rows["doc_id"].chunk(0).take(pa.array(path))
        self.queries, self.top = queries, queries.top
        by_place = np.argsort(queries.order)
        self.weight = queries.weight[by_place]
        self.best = np.zeros((len(queries.items), self.top), np.int64)  # best scores of each query so far
        self.found: list[np.ndarray] = []

    def search(self) -> pa.RecordBatch:
        """The best documents of the tree for each query."""
        owner, term, repeats = self.queries.owner, self.queries.order[self.queries.term], self.queries.repeats
        stack = [(0, len(self.m), 0, np.full(len(self.best), np.inf), (owner, term, repeats))]
        while stack:
            low, high, depth, bound, asked = stack.pop()
            asked = self._that_can_win(bound, asked)
            if not len(asked[0]):
                continue
            if high - low <= LEAF_ROWS:
                self._score(low, high, asked)
                continue
            children = [(a, b, d, self._bound(a, b, asked), asked) for a, b, d in self._children(low, high, depth)]
            children.sort(key=lambda x: x[3].sum())
            stack += children
        found = np.concatenate(self.found or [np.empty((0, 3), np.int64)])
        query, doc, score = found[found[:, 2] >= self.best[found[:, 0], -1]].T
        order = np.lexsort((self.ids.fill_null(2**63 - 1).to_numpy()[doc], -score, query))
        query, doc, score = query[order], doc[order], score[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < self.top
        return pa.RecordBatch.from_arrays([pa.array(self.queries.items, pa.int64()).take(pa.array(query[keep])), self.ids.take(pa.array(doc[keep])),
                                           pa.array(score[keep])], names=["item_id", "doc_id", "score"])

    def _that_can_win(self, bound: np.ndarray, asked: tuple) -> tuple:
        """The terms of those queries for which the bound reaches the last of the best scores."""
        wins = bound >= np.maximum(self.best[:, -1], 1)
        keep = wins[asked[0]]
        return tuple(x[keep] for x in asked)

    def _children(self, low: int, high: int, depth: int) -> list[tuple[int, int, int]]:
        """Ranges that go on with different terms after the path that all documents from ``low`` to ``high`` share.

        Small neighbours are kept together, and documents whose path ends here are split by number.
        """
        first, last = (self.path[self.where[i] + depth:self.where[i + 1]] for i in (low, high - 1))
        short = min(len(first), len(last))
        differ = np.flatnonzero(first[:short] != last[:short])
        depth += int(differ[0]) if len(differ) else short
        ended = low + int((np.diff(self.where[low:high + 1]) == depth).sum())
        edges = np.arange(low, ended, LEAF_ROWS).tolist()
        if ended < high:
            following = self.path[self.where[ended:high] + depth]
            starts = np.r_[ended, ended + 1 + np.flatnonzero(following[1:] != following[:-1])]
            for start, end in zip(starts.tolist(), np.r_[starts[1:], high].tolist()):
                if not edges or end - edges[-1] > LEAF_ROWS:
                    edges.append(start)
        return [(a, b, depth) for a, b in zip(edges, [*edges[1:], high])]

    def _bound(self, low: int, high: int, asked: tuple) -> np.ndarray:
        """What no document of a subtree can exceed, for each query: all terms at their largest count in the shortest document."""
        entries = slice(self.where[low], self.where[high])
        most = np.zeros(len(self.weight), np.int64)
        np.maximum.at(most, self.path[entries], self.counts[entries])
        gain = self.weight * (1_000_000_000 * most // (1000 * most + 12 * self.m[low:high].min()))
        owner, term, repeats = asked
        return np.bincount(owner, gain[term] * repeats, len(self.best)) + 1

    def _score(self, low: int, high: int, asked: tuple) -> None:
        """Exact scores of a few documents; the best are kept."""
        entries = slice(self.where[low], self.where[high])
        counts, doc = self.counts[entries], np.repeat(np.arange(high - low), np.diff(self.where[low:high + 1]))
        gain = self.weight[self.path[entries]] * (1_000_000_000 * counts // (1000 * counts + 12 * self.m[low:high][doc]))
        kinds, column = np.unique(self.path[entries], return_inverse=True)
        table = np.zeros((len(kinds), high - low), np.int64)
        table[column, doc] = gain
        owner, term, repeats = asked
        row = np.minimum(np.searchsorted(kinds, term), len(kinds) - 1)
        here = kinds[row] == term
        owner, row, repeats = owner[here], row[here], repeats[here]
        if not len(owner):
            return
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        scores, asking = np.add.reduceat(table[row] * repeats[:, None], starts), owner[starts]
        query, doc = np.nonzero(scores >= np.maximum(self.best[asking, -1], 1)[:, None])
        self.found.append(np.stack([asking[query], low + doc, scores[query, doc]], 1))
        both = np.hstack([self.best[asking], scores])
        self.best[asking] = -np.sort(-both, 1)[:, :self.top]
