"""Removing text that already stands in an earlier document.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller id.  The first copy of a passage therefore stays and
all later ones go, wherever they stand in their documents.

In suffix order, strings that begin alike are neighbours: the longest earlier
match of a position is with the nearest neighbour before or after it that lies
in an earlier document (the longest previous factor).  No task can hold the
suffixes of a whole corpus, so they are dealt out first:

1. Every string of ``length`` bytes is filed under the smallest hash among its
   substrings of ``ANCHOR`` bytes.  Equal strings have equal anchors.  A stretch
   of neighbouring strings with one anchor is a unit; about 1/16 of the bytes
   start one.
2. Units of equal content are settled by comparing hashes of content and
   document ids.  What remains are units that share an anchor but differ, as at
   the edges of copied passages.
3. Only their text is fetched and put into suffix order, where earlier matches
   are read off.  Anchors with very many such units are split further by the
   hash of each string, so no task gets them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeeline.llm.sharing import grouped_by_number, join_narrow, settled, shuffle_width
from rupeeline.llm.textbytes import RollingHash, expand_ranges, text_blocks

ANCHOR = 20
SPLIT_UNITS = 2_000
# Text whose units one task sorts. Parts that grow with the corpus would be spilled to disk.
PART_BYTES = 32 << 20


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every row of ``docs`` with its repeated text cut out.

    Returns all columns of ``docs`` but ``text`` and those that bear one of the following
    names, then ``n_bytes`` of the whole text as UTF-8, ``n_removed`` bytes, ``n_spans`` maximal removed runs, ``kept_sha256``
    of the bytes left and ``kept_text`` (a character that is cut in two is
    dropped). Null text counts as empty.  Texts below ``length`` bytes never
    lose anything.  Rows without a ``doc_id`` are returned whole and take no part.
    Repeated rows with one id are one document: none of them is earlier.
    """
    results = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    others = [F.col(f"rest.c{i}").alias(c) for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", *results)]
    return _without_repeats(docs, length).select("doc_id", *others, *results)


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The rows of ``docs`` with what ``remove_repeats`` leaves of their text; all other columns stay as they are."""
    place = {"doc_id": "doc_id", "text": "kept_text"}
    return _without_repeats(docs, length).select(*[F.col(place.get(c, f"rest.c{i}")).alias(c) for i, c in enumerate(docs.columns)])


def _without_repeats(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, rest, n_bytes, n_removed, n_spans, kept_sha256, kept_text); ``rest`` holds the other columns by number."""
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR} bytes")
    rest = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.struct(*rest).alias("rest") if rest else F.lit(0).alias("rest"))
    # Only rows that share their id need a key of their text; the others' zeros take no room in the shuffles.
    shared = settled(rows.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("shared")))
    keyed = join_narrow(rows, shared, "doc_id", "left").select(
        "doc_id", F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0).cast("long")).alias("text_key"), "text", "rest")
    parts = _number_of_parts(rows)
    units = (keyed.select("doc_id", "text_key", "text").where("doc_id is not null")
             .mapInArrow(lambda batches: _anchored_units(batches, length, parts), _UNITS))
    found = settled(grouped_by_number(units, "part", parts).applyInArrow(lambda group: _settle_units(group, length), _FOUND))
    asked = (found.where("asked is not null").groupBy("doc_id", "text_key")
             .agg(F.collect_list("asked").alias("asked")))
    # Both joins below read the texts in the same columns, so one shuffle of them serves both.
    pieces = (keyed.join(asked.hint("shuffle_hash"), ["doc_id", "text_key"], "left")
              .mapInArrow(lambda batches: _cut_units(batches, length, parts), _PIECES))
    edges = grouped_by_number(pieces, "part", parts).applyInArrow(lambda group: _match_in_suffix_order(group, length), _SPANS)
    spans = (found.where("spans is not null").select("doc_id", "text_key", "spans").unionByName(edges)
             .groupBy("doc_id", "text_key").agg(F.collect_list("spans").alias("spans")))
    cut = keyed.join(spans.hint("shuffle_hash"), ["doc_id", "text_key"], "left").select("doc_id", "rest", "text", "spans")
    rest_type = cut.schema["rest"].dataType.simpleString()
    return cut.mapInArrow(_cut_spans, f"doc_id long, rest {rest_type}, n_bytes long, n_removed long, n_spans long, "
                                      "kept_sha256 string, kept_text string")


def _number_of_parts(rows: DataFrame) -> int:
    """At least the session's shuffle partitions, and more for a corpus that would overfill them."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_width(rows), -(-size // PART_BYTES))


_UNITS = "part int, ids binary, keys binary, anchor binary, content binary, doc binary, start binary, count binary"
_FOUND = "doc_id long, text_key long, spans binary, asked binary"
_PIECES = "part int, ids binary, keys binary, doc binary, start binary, size binary, bytes binary"
_SPANS = "doc_id long, text_key long, spans binary"
_ASKED = np.dtype([("start", "<i8"), ("count", "<i8"), ("anchor", "<u8"), ("ways", "<i8")])


def _anchored_units(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    for rows, data, ends in text_blocks(batches):
        if len(data) < length:
            continue
        start, count, anchor, content = _units(data, ends, length)
        if not len(start):
            continue
        doc = np.searchsorted(ends, start, "right") - 1
        ids, keys = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
        start = start - ends[doc]
        anchor >>= np.uint64(24)  # a chance match only makes two units be compared; the content's 64 bits decide
        part = (anchor % np.uint64(parts)).astype(np.int64)
        # Of units that repeat within the block, the earliest document's go with their anchor; the
        # others are settled already and travel under a mark (count below 0), dealt out by document.
        order = np.lexsort((ids[doc], content))
        new = np.r_[True, content[order][1:] != content[order][:-1]]
        first = ids[doc[order]][new][np.cumsum(new) - 1]
        late = np.zeros(len(start), bool)
        late[order] = ids[doc[order]] > first
        count[late] *= -1
        part[late] = ids[doc[late]] % parts
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(bounds)):
            pick = order[bounds[p]:bounds[p + 1]]
            docs, at = np.unique(doc[pick], return_inverse=True)
            yield _row(part=int(p), ids=ids[docs], keys=keys[docs], anchor=anchor[pick], content=content[pick],
                       doc=at, start=start[pick], count=count[pick],
                       kinds={"doc": np.int32, "start": np.int32, "count": np.int32})


def _row(part: int, kinds: dict, **arrays: np.ndarray) -> pa.RecordBatch:
    packed = {k: _pack(v.astype(kinds[k]) if k in kinds else v) for k, v in arrays.items()}
    return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), **{k: pa.array([v], pa.binary()) for k, v in packed.items()}})


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal rank stand together: the high ones are mostly alike, and the shuffle compresses them away."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _units(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of strings of ``length`` bytes with one anchor: first start, number, anchor, hash of all their bytes."""
    hashes = RollingHash(data)
    smallest, reach, wide = hashes.of_length(ANCHOR), 1, length - ANCHOR + 1
    while reach < wide:
        step = min(reach, wide - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    tail = np.maximum(ends[:-1], ends[1:] - length + 1)  # no string starts in a text's last bytes
    tail = expand_ranges(tail, ends[1:] - tail)
    inside = np.ones(len(smallest), bool)
    inside[tail[tail < len(smallest)]] = False
    fresh = inside.copy()
    fresh[1:] &= (smallest[1:] != smallest[:-1]) | ~inside[:-1]
    start = np.flatnonzero(fresh)
    total = np.r_[0, np.cumsum(inside)]
    count = np.diff(np.r_[total[start], total[-1]])
    return start, count, smallest[start], hashes.of(start, start + count + length - 1)


def _by_document(ids: np.ndarray, keys: np.ndarray, doc: np.ndarray, records: np.ndarray) -> tuple[pa.Array, ...]:
    """One row for each document that has records: its id, its text key and its records as bytes."""
    order = np.argsort(doc, kind="stable")
    docs, first = np.unique(doc[order], return_index=True)
    where = (np.r_[first, len(order)] * records.dtype.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(where), pa.py_buffer(records[order].tobytes())])
    return pa.array(ids[docs]), pa.array(keys[docs]), packed


def _unpack(table: pa.Table, column: str, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    rows = [np.frombuffer(x, np.uint8).reshape(size, -1).T for x in table.column(column).to_pylist()]
    return np.ascontiguousarray(np.vstack(rows)).view(kind).ravel()


def _documents(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and text keys of all rows' documents, and each record's place among them."""
    sizes = np.array([len(x) // 8 for x in table.column("ids").to_pylist()])
    records = np.array([len(x) // 4 for x in table.column("doc").to_pylist()])
    return (_unpack(table, "ids", np.int64), _unpack(table, "keys", np.int64),
            _unpack(table, "doc", np.int32) + np.repeat(np.cumsum(sizes) - sizes, records))


def _settle_units(table: pa.Table, length: int) -> pa.Table:
    """Spans of units whose content an earlier document has, and requests for the text of those still open."""
    ids, keys, doc = _documents(table)
    anchor, content = (_unpack(table, c, np.uint64) for c in ("anchor", "content"))
    start, count = (_unpack(table, c, np.int32).astype(np.int64) for c in ("start", "count"))
    late = count < 0
    count = np.abs(count)
    live = np.flatnonzero(~late)
    order = live[np.lexsort((ids[doc[live]], content[live], anchor[live]))]
    a, c, d = anchor[order], content[order], ids[doc[order]]
    new_anchor = np.r_[True, a[1:] != a[:-1]][:len(a)]
    new_unit = new_anchor | np.r_[True, c[1:] != c[:-1]][:len(a)]
    seen_before = d > d[new_unit][np.cumsum(new_unit) - 1]
    late[order[seen_before]] = True
    group = np.cumsum(new_anchor) - 1
    units = np.bincount(group[new_unit], minlength=1)
    open_units = ~seen_before & (units[group] > 1)
    pick = order[open_units]
    asked = np.empty(len(pick), _ASKED)
    asked["start"], asked["count"], asked["anchor"] = start[pick], count[pick], anchor[pick]
    asked["ways"] = -(-units[group[open_units]] // SPLIT_UNITS)
    pairs = np.stack([start[late], start[late] + count[late] + length - 1], 1)
    spans = np.ascontiguousarray(pairs).view("<i8,<i8").ravel()
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("spans", pa.binary()), ("asked", pa.binary())])
    tables = []
    for name, rows, records in (("spans", doc[late], spans), ("asked", doc[pick], asked)):
        i, k, packed = _by_document(ids, keys, rows, records)
        other = pa.nulls(len(i), pa.binary())
        tables.append(pa.table([i, k, *((packed, other) if name == "spans" else (other, packed))], schema=schema))
    return pa.concat_tables(tables)


def _cut_units(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The text of open units, dealt out by anchor."""
    for rows, data, ends in text_blocks(batches):
        lists = rows.column("asked").to_pylist()
        sizes = np.array([sum(map(len, x or ())) for x in lists]) // _ASKED.itemsize
        if not sizes.any():
            continue
        asked = np.frombuffer(b"".join(b for x in lists if x for b in x), _ASKED)
        doc = np.repeat(np.arange(len(lists)), sizes)
        start, count, route = asked["start"] + ends[doc], asked["count"], asked["anchor"]
        late = np.zeros(len(asked), bool)
        ids, keys = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
        if (many := asked["ways"] > 1).any():
            # Strings of a frequent anchor go their own ways, by their hash; of those that repeat
            # within the block only the earliest document's is sent with its text.
            each = expand_ranges(start[many], count[many])
            owner = np.repeat(doc[many], count[many])
            content = RollingHash(data).of(each, each + length)
            order = np.lexsort((ids[owner], content))
            new = np.r_[True, content[order][1:] != content[order][:-1]]
            again = np.zeros(len(each), bool)
            again[order] = ids[owner[order]] > ids[owner[order]][new][np.cumsum(new) - 1]
            way = np.repeat(route[many], count[many]) + content % np.repeat(asked["ways"][many], count[many]).astype(np.uint64)
            start, count = np.r_[start[~many], each], np.r_[count[~many], np.ones(len(each), np.int64)]
            route, doc, late = np.r_[route[~many], way], np.r_[doc[~many], owner], np.r_[late[~many], again]
        size = count + length - 1
        part = (route * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % np.uint64(parts)
        part = np.where(late, ids[doc] % parts, part.astype(np.int64))
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(bounds)):
            pick = order[bounds[p]:bounds[p + 1]]
            docs, at = np.unique(doc[pick], return_inverse=True)
            sent = pick[~late[pick]]
            yield _row(part=int(p), ids=ids[docs], keys=keys[docs], doc=at, start=(start - ends[doc])[pick],
                       size=np.where(late, -size, size)[pick], bytes=data[expand_ranges(start[sent], size[sent])],
                       kinds={"doc": np.int32, "start": np.int32, "size": np.int32})


def earlier_match(strings: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows of ``strings`` (fixed-length suffix heads) also occur with a smaller ``doc``.

    In suffix order, the previous and the next position with a smaller document
    hold the longest earlier matches. The match has full length if that position
    lies in the same stretch of equal heads, so running minima from either side,
    begun anew at each stretch, tell whether there is one.
    """
    order = np.argsort(strings, kind="stable")
    heads, (_, rank) = strings[order], np.unique(doc[order], return_inverse=True)
    stretch = np.cumsum(np.r_[True, heads[1:] != heads[:-1]][:len(heads)])
    width = int(rank.max(initial=0)) + 1
    before = np.minimum.accumulate(rank - stretch * width) + stretch * width
    after = (np.minimum.accumulate((rank + stretch * width)[::-1])[::-1]) - stretch * width
    found = np.empty(len(order), bool)
    found[order] = np.minimum(before, after) < rank
    return found


def _match_in_suffix_order(table: pa.Table, length: int) -> pa.Table:
    ids, keys, doc = _documents(table)
    start, size = (_unpack(table, c, np.int32).astype(np.int64) for c in ("start", "size"))
    text = _unpack(table, "bytes", np.uint8)
    sent = size > 0
    count = size[sent] - length + 1
    each = expand_ranges(np.cumsum(size[sent]) - size[sent], count)
    owner = np.repeat(doc[sent], count)
    place = expand_ranges(start[sent], count)
    if len(each):
        heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, length)[each]).view(f"S{length}").ravel()
        found = earlier_match(heads, ids[owner])
        owner, place = owner[found], place[found]
    owner, place = np.r_[owner, doc[~sent]], np.r_[place, start[~sent]]
    order = np.lexsort((place, owner))
    owner, place = owner[order], place[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (place[1:] > place[:-1] + 1)][:len(owner)]
    last = np.r_[new[1:], True][:len(owner)]
    spans = np.stack([place[new], place[last] + length], 1)
    i, k, packed = _by_document(ids, keys, owner[new], np.ascontiguousarray(spans).view("<i8,<i8").ravel())
    return pa.table([i, k, packed], names=["doc_id", "text_key", "spans"])


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, ends in text_blocks(batches):
        n_bytes, n_removed, n_spans, sha, kept = np.diff(ends), [], [], [], []
        for i, packed in enumerate(rows.column("spans").to_pylist()):
            text = data[ends[i]:ends[i + 1]].tobytes()
            pieces, removed, at, runs = [], 0, 0, 0
            if packed:
                spans = np.frombuffer(b"".join(packed), "<i8").reshape(-1, 2)
                spans = spans[np.argsort(spans[:, 0], kind="stable")]
                reach = np.maximum.accumulate(spans[:, 1])
                new = np.r_[True, spans[1:, 0] > reach[:-1]]
                for first, last in zip(spans[new, 0].tolist(), reach[np.r_[new[1:], True]].tolist()):
                    pieces.append(text[at:first])
                    removed, at, runs = removed + last - first, last, runs + 1
            left = b"".join(pieces) + text[at:]
            n_removed.append(removed)
            n_spans.append(runs)
            sha.append(hashlib.sha256(left).hexdigest())
            kept.append(left.decode("utf-8", "ignore"))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("rest"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(n_spans, pa.int64()), pa.array(sha), pa.array(kept)],
            names=["doc_id", "rest", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
