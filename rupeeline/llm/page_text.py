"""The main text of web pages, chosen by boosted trees over page elements.

Trees judge every block element by its tag, names, depth, siblings and the density of
text and links in it. Single judgements can contradict each other, so the page is
decoded as a whole: an element counts as main text only if all elements around it
do, and of all such choices the likeliest is taken.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeeline.llm.page_samples import IN, sample_page
from rupeeline.llm.page_tree import Page

WORD_PAGES, SAMPLE_PAGES = 300, 1_500
TREES, DEPTH, RATE, BINS = 60, 5, 0.25, 32


class BoostedTrees:
    """Log-odds of a yes-or-no label by gradient-boosted trees over binned features."""

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
        binned, n = self._binned(rows), rows.shape[1]
        margin = np.zeros(len(rows))
        self.trees = []
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = labels - chance, chance * (1 - chance)
            node, splits = np.zeros(len(rows), int), []
            for level in range(DEPTH):
                count = 1 << level
                cell = (node[:, None] * n + np.arange(n)) * BINS + binned
                grad, hess = (np.bincount(cell.ravel(), np.repeat(x, n), count * n * BINS).reshape(count, n, BINS).cumsum(2) for x in (slope, curve))
                gain = (grad ** 2 / (hess + 1) + (grad[..., -1:] - grad) ** 2 / (hess[..., -1:] - hess + 1)).reshape(count, -1)
                best = gain.argmax(1)
                feature, cut = best // BINS, best % BINS
                splits.append((feature, cut))
                node = node * 2 + (binned[np.arange(len(rows)), feature[node]] > cut[node])
            size = 1 << DEPTH
            leaves = RATE * np.bincount(node, slope, size) / (np.bincount(node, curve, size) + 1)
            margin += leaves[node]
            self.trees.append((splits, leaves))
        return self

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(cuts, column, "left") for cuts, column in zip(self.cuts, rows.T)])

    def margin(self, rows: np.ndarray) -> np.ndarray:
        binned, at, out = self._binned(rows), np.arange(len(rows)), np.zeros(len(rows))
        for splits, leaves in self.trees:
            node = np.zeros(len(rows), int)
            for feature, cut in splits:
                node = node * 2 + (binned[at, feature[node]] > cut[node])
            out += leaves[node]
        return out


def decode(parents: list[int], margin: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which every chosen element's parent is chosen too."""
    gain = np.clip(margin, -6, 6).tolist()
    for i in range(len(parents) - 1, 0, -1):
        if gain[i] > 0:
            gain[parents[i]] += gain[i]
    chosen = [True] * len(parents)
    for i in range(1, len(parents)):
        chosen[i] = gain[i] > 0 and chosen[parents[i]]
    return chosen


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Main text of each page: its blocks in page order, one to a line."""
    trees = [Page(html) for html in pages]
    margins = model.margin(np.vstack([t.features() for t in trees]))
    texts, at = [], 0
    for tree in trees:
        chosen = decode(tree.parents, margins[at:at + len(tree.tags)])
        at += len(tree.tags)
        texts.append("\n".join(text for node, text, _ in tree.runs if chosen[node]))
    return texts


def fit_page_model(pages: DataFrame, seed: int = 0) -> BoostedTrees:
    """Learns from ``SAMPLE_PAGES`` labelled layouts, filled with words from the ``WORD_PAGES`` pages with the lowest hash."""
    known = pages.where("html is not null")
    ids = [r[0] for r in known.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(WORD_PAGES).collect()]
    begins = known.where(F.col("page_id").isin(ids)).select(F.xxhash64("page_id"), "page_id", F.substring("html", 1, 20_000).alias("html"))
    words = sorted({w for *_, html in begins.orderBy(*begins.columns).limit(WORD_PAGES).collect() for w in re.sub(r"<[^>]*>|&\w+;|[<>&]", " ", html).split()})
    words, draw = words or ["word", "text", "page"], random.Random(seed)
    rows, labels = [], []
    for _ in range(SAMPLE_PAGES):
        html = sample_page(draw, words)
        tree = Page(html)
        rows.append(tree.features())
        marks = [IN in found for found in re.findall(r"<(?!/|html|a |b>|input)[^>]*>", html)]
        labels.append([True, *marks])
    return BoostedTrees().fit(np.vstack(rows), np.concatenate(labels).astype(float))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages(page_id, url, html)``.

    White space within a block becomes one space. The text is empty for null and empty
    pages and for those without main text. Repeated rows are read one by one.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                texts = main_texts([html or "" for html in batch.column("html").to_pylist()], sent.value)
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
