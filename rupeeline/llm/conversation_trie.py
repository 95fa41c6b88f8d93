"""Prefix trie of conversations, built by truncation peeling.

Conversations that begin alike share turns that need to be processed only once;
the trie tells where and how much. It is found from its deepest level upwards: the
conversations that end at a level join the nodes that survive from the level below,
every node then loses its last turn, and those that have become equal are merged.
One such pass finds all nodes and sums up their subtrees.

To spread the work, equal conversations are merged first and the rest are sorted by
their turns and dealt out in ranges. Within a range all nodes are finished but those
that its first and its last conversation pass through; another range may hold more of
these. Only they are peeled again, together, until one range is left.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeeline.llm.sharing import join_narrow, settled

# Characters that stand for one turn in a path: a digest of role and text, and the text's length.
TURN, LENGTH = 40, 8
RANGE_ROWS = 10_000

NODE = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PATH = f"path string, parts array<struct<{NODE}>>"
OWN = "depth long, parent_conv_id long, own string, above string"
PEELED = f"{OWN}, {NODE}, {PATH}"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns(conv_id, turn, role, text)``.

    Columns: conv_id, the smallest id of a conversation that begins with the node's turns;
    depth; parent_conv_id, that of the parent (root: null); n_convs, how many begin so; n_children;
    n_leaves, nodes without children in the subtree; saved_tokens, summed over the subtree, code
    points of the node's last text times all conversations but one; ends_sha256, of the ids of those
    that have no further turn, ascending and joined by commas. Subtrees include their top.

    Turns are ordered by number, null first, and equal numbers by a digest of their content.
    Null roles and texts count as empty, repeated rows as further turns, rows without conv_id not at
    all. ``members(conv_id)`` names conversations to count even if they have no turn. An empty table
    has no nodes. Of each text only a digest and the length are shuffled; one conversation's digests
    have to fit into a task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    code = F.concat(F.md5(F.concat(F.md5(role), text)), F.lpad(F.hex(F.length(text)), LENGTH, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").cast("long").alias("turn"), code.alias("code")).alias("turn"))
    if members is not None:
        rows = rows.union(members.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    paths = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.array_join("turns.code", "").alias("path")))
    waiting, nodes, opened = settled(_merge_equal(paths)), [], []
    while True:
        count = waiting.count()
        ranges = max(1, -(-count // RANGE_ROWS))
        dealt = waiting.repartitionByRange(ranges, "path") if ranges > 1 else waiting.coalesce(1)
        peeled = settled(dealt.sortWithinPartitions("path").mapInArrow(
            _peel(whole=ranges == 1, again=bool(nodes)), PEELED))
        nodes.append(peeled.where("path is null").drop("path", "parts"))
        if nodes[1:]:
            opened.append(nodes[-1].where("own is not null").select(F.col("own").alias("above"), F.col("conv_id").alias("above_id")))
        if ranges == 1:
            break
        waiting = peeled.where("path is not null").select("path", "parts")
    found = reduce(DataFrame.union, nodes)
    if opened:  # parents that were finished after their children
        found = join_narrow(found, reduce(DataFrame.union, opened), "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id"))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _merge_equal(paths: DataFrame) -> DataFrame:
    """(path, parts) for each distinct conversation, however many are equal: their ids are joined in blocks, which are then hashed in order."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = paths.groupBy("path", F.shiftright("conv_id", 10).alias("block")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ids.alias("ids"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = part = ends = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    if part:
                        done.append({"path": path, "parts": [part | {"ends_sha256": ends.hexdigest()}]})
                    path, ends = row["path"], hashlib.sha256(row["ids"].encode())
                    part = {"conv_id": row["conv_id"], "n_convs": row["n_convs"], "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
                else:
                    ends.update(b"," + row["ids"].encode())
                    part["n_convs"] += row["n_convs"]
            yield pa.RecordBatch.from_pylist(done, _PATH)
        if part:
            yield pa.RecordBatch.from_pylist([{"path": path, "parts": [part | {"ends_sha256": ends.hexdigest()}]}], _PATH)
    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(merge, PATH)


def _arrow(columns: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (x.split() for x in columns.split(", "))]


_PATH = pa.schema([("path", pa.string()), ("parts", pa.list_(pa.struct(_arrow(NODE))))])
_PEELED = pa.schema([*_arrow(f"{OWN}, {NODE}"), *_PATH])


class _Node:
    """What is known of a node so far."""

    __slots__ = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "open")

    def __init__(self) -> None:
        self.conv_id, self.ends_sha256, self.open = None, None, False
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0

    def add(self, conv_id: int | None, n_convs: int, n_children: int, n_leaves: int, saved_tokens: int, ends_sha256: str | None) -> None:
        if conv_id is not None and (self.conv_id is None or conv_id < self.conv_id):
            self.conv_id = conv_id
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens
        self.ends_sha256 = ends_sha256 or self.ends_sha256

    def known(self) -> dict:
        return {name: getattr(self, name) for name in _Node.__slots__[:-1]}


def _peel(whole: bool, again: bool):
    """Peels one range of sorted paths; ``whole``: there is no other, ``again``: its nodes have been open before.

    ``parts`` holds what is known of the nodes along a path, the deepest first. What is still
    open at the end is returned in the same form, as one or two paths.
    """
    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending = defaultdict(list)
        first = last = None
        for batch in batches:
            for path, parts in zip(batch.column("path").to_pylist(), batch.column("parts").to_pylist()):
                first, last = path if first is None else first, path
                for up, part in enumerate(parts):
                    ending[len(path) // TURN - up].append((path, part))
        if first is None:
            return
        below: dict[str, _Node] = {}
        spines: dict[str, list[dict]] = {first: [], last: []}
        for depth in range(max(ending), -1, -1):
            level: dict[str, _Node] = defaultdict(_Node)
            for path, node in below.items():
                parent = level[path[:-TURN]]
                if not node.open:
                    parent.add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved_tokens, None)
            for path, part in ending.pop(depth, ()):
                level[path[:depth * TURN]].add(**part)
            for path, node in level.items():
                node.open = not whole and (first.startswith(path) or last.startswith(path))
                if node.open:
                    spines[first if first.startswith(path) else last].append(node.known())
                else:
                    node.n_leaves = node.n_leaves or 1
                    node.saved_tokens += (node.n_convs - 1) * (int(path[-LENGTH:], 16) if path else 0)
            yield _rows(depth + 1, below, level, again)
            below = level
        yield _rows(0, below, {}, again)
        open_paths = {path: parts for path, parts in spines.items() if parts}
        yield pa.RecordBatch.from_pylist([{"path": path, "parts": parts} for path, parts in open_paths.items()], _PEELED)
    return peel


def _rows(depth: int, nodes: dict[str, _Node], parents: dict[str, _Node], again: bool) -> pa.RecordBatch:
    """The finished nodes of a level, with their parent's id or, if the parent is still open, a digest to find it by."""
    rows = []
    for path, node in nodes.items():
        if not node.open:
            parent = parents[path[:-TURN]] if depth else None
            waits = parent is not None and parent.open
            rows.append(node.known() | {
                "depth": depth, "parent_conv_id": parent.conv_id if parent and not waits else None,
                "own": _digest(path) if again else None, "above": _digest(path[:-TURN]) if waits else None,
                "ends_sha256": node.ends_sha256 or NO_ENDS})
    return pa.RecordBatch.from_pylist(rows, _PEELED)


def _digest(path: str) -> str:
    return hashlib.md5(path.encode()).hexdigest()
