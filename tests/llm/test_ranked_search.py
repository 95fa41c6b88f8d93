"""Ranked search against scores worked out one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rupeeline.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _brute_force(docs: list[tuple], queries: dict, top: int) -> set[tuple]:
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in queries.items():
        scores = []
        for number, (i, c) in enumerate(counts):
            m = 100 - 25 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                        for t in _terms(text) if t in c)
            scores.append((-score, i is None, i or 0, number, i))
        rows |= {(item, rank, x[4], -x[0]) for rank, x in enumerate(sorted(x for x in scores if x[0])[:top], 1)}
    return rows


@pytest.mark.parametrize(("top", "leaf", "tree"), [(20, 64, 2_000_000), (3, 2, 300)])
def test_ranking_matches_brute_force(spark, monkeypatch, top, leaf, tree):
    """With nulls, empty and very long texts, many copies, ties, and terms that differ only in case."""
    monkeypatch.setattr(ranked_search, "LEAF_ROWS", leaf)
    monkeypatch.setattr(ranked_search, "TREE_TERMS", tree)
    draw = random.Random(6)
    words = [w + end for w in ("the", "of", "Straße", "ÉTÉ", "a1", "zz", "q") for end in ("", "S", "x", "9")]
    say = lambda n: "".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))])[0] + draw.choice(" ,\n_") for _ in range(n))
    docs = [(i * 37 % 401, say(draw.randint(1, 40))) for i in range(400)]
    docs += [(500 + i, "the the of zz") for i in range(150)] + [(900, None), (901, ""), (902, "?!"), (903, say(20_000)), (None, "q9 q9"), (904, "q9 q9")]
    queries = {i: say(draw.randint(1, 12)) for i in range(15)} | {20: "nowhere", 21: None, 22: "", 23: "zz ZZ the", None: "q9"}
    got = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                       spark.createDataFrame(list(queries.items()), "item_id long, text string"), top)
    assert {tuple(r) for r in got.collect()} == _brute_force(docs, queries, top)


def test_queries_in_parts_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "d")], "doc_id long, text string")
    queries = spark.createDataFrame([(i, t) for i, t in enumerate(["a", "b", "c", "a"])] + [(3, "c")], "item_id long, text string")
    whole = {tuple(r) for r in ranked_search.rank_documents(docs, queries).collect()}
    assert {(x[0], x[2]) for x in whole} == {(0, 1), (1, 1), (1, 2), (2, 2), (3, 1), (3, 2)}
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 2)
    assert {tuple(r) for r in ranked_search.rank_documents(docs, queries).collect()} == whole
    assert ranked_search.rank_documents(docs.limit(0), queries).count() == ranked_search.rank_documents(docs, queries.limit(0)).count() == 0
