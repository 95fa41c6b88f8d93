"""The conversation trie against one built turn by turn in plain Python, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from rupeeline.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string"


def _brute_force(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        leaves = sum(not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(x) == len(node) + 1 for x in below),
                  leaves, saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("range_rows", [5, 10_000])
def test_trie_matches_brute_force(spark, monkeypatch, range_rows):
    """With nulls, empty turns, conversations without turns, many equal ones, prefixes of others and one very long one."""
    monkeypatch.setattr(trie, "RANGE_ROWS", range_rows)
    draw = random.Random(11)
    say = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "é😀", "yes", "no", "a longer answer"]))
    found = {i * 7 - 50: [say() for _ in range(draw.randint(0, 5))] for i in range(60)}
    found |= {1000 + i: [("user", "hello"), ("assistant", "hi")] for i in range(40)}
    found |= {3000: [("user", "hello")] * 150, 3001: [("user", "hello")] * 149 + [("user", "bye")]}
    rows = [(i, turn or None, role, text or None) for i, turns in found.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "nobody's turn")], TURNS).repartition(3)
    members = spark.createDataFrame([(i,) for i in found], "conv_id long")
    got = trie.conversation_trie(turns, members)
    expected = _brute_force(found)
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, expected))


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None)], TURNS)
    got = {(r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children) for r in trie.conversation_trie(turns).collect()}
    assert got == {(0, 1): (None, 2, 2), (1, 1): (1, 1, 1), (2, 1): (1, 1, 0), (1, 2): (1, 1, 0)}
    assert trie.conversation_trie(turns.limit(0)).count() == 0
