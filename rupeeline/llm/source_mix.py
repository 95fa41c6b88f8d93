"""Mixing sources to target weights with whole blocks of words.

Sources share the corpus's words by weight, none getting more than
``max_repeats`` times what it has. Each source is cut into shards of bounded size
by a seeded hash of its documents, so a source that holds a third of the corpus is
spread over many tasks. The mix is handed out in blocks of equal word count by the
Sainte-Laguë method: each block goes to the shard with the highest quotient of its
target over (2 x blocks so far + 1). Shards with a small target are handed single
words instead, so that each source comes near its target. Within a shard, blocks follow a seeded order
of documents and begin anew when all are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rupeeline.llm.sharing import join_narrow, settled, shuffle_width

# Shards with a target of fewer blocks than this are handed single words.
FEW_BLOCKS = 100

WORD = "[^\\x20\\x09-\\x0D]+"


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                block_words: int = 16, shard_words: int = 1_000_000, seed: int = 42) -> DataFrame:
    """How many words of each document go into the mix.

    Sources in code-point order (null last, as a source of its own) take the
    ``weights`` in turn. Returns one row per row of ``docs``: doc_id, source, size in
    words (null text: 0), source_size, target of the source in words, and taken, the
    words the mix takes, repeats counted. Repeated rows count as documents of their
    own. Reruns give the same mix.
    """
    sized = settled(docs.select(F.col("doc_id"), F.col("source"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = _targets(sized, weights, max_repeats)
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    parts = join_narrow(sized.withColumn("key", _key()), sources, "key").withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), shards))
    totals = settled(parts.groupBy("key", "shard").agg(F.sum("size").alias("shard_size"), F.first("target").alias("target"),
                                                       F.first("source_size").alias("source_size")))
    totals = totals.withColumn("votes", F.when(
        F.col("source_size") > 0, F.col("target") * F.col("shard_size") / F.col("source_size")).otherwise(0.0))
    small = F.col("votes") < FEW_BLOCKS * block_words
    quotas = (_blocks_by_quotient(totals.where(~small), block_words, max_repeats)
              .union(_blocks_by_quotient(totals.where(small), 1, max_repeats)))
    order = Window.partitionBy("key", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = parts.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rounds = F.expr("CASE WHEN shard_size > 0 THEN words div shard_size ELSE 0L END")
    part = F.expr("CASE WHEN shard_size > 0 THEN words % shard_size ELSE 0L END")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), part - (F.col("end") - F.col("size"))))
    return (placed.join(quotas, ["key", "shard"])
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")))


def _key():
    """Sources in their order, null last, as a value that joins and groups like any other."""
    return F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce("source", F.lit("")))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``rank`` from 0, without passing all through one task: each range is numbered on from those before."""
    ranged = settled(rows.repartitionByRange(shuffle_width(rows), *order).withColumn("range", F.spark_partition_id()))
    before = ranged.groupBy("range").count().withColumn(
        "before", F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)))
    rank = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1 + F.coalesce("before", F.lit(0))
    return ranged.join(F.broadcast(before.drop("count")), "range").withColumn("rank", rank).drop("range", "before")


def _targets(sized: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """(key, source_size, target) of every source; what exceeds a source's limit is shared again by weight."""
    sums = sized.groupBy(_key().alias("key")).agg(F.sum("size").alias("source_size"))
    ranked = _numbered(sums, "key")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("rank", F.lit(len(weights))) + 1).cast("int"))
    weighed = settled(ranked.select("key", "source_size", weight.alias("weight")))
    limit, share, full = max_repeats * F.col("source_size"), 0.0, -1
    while True:
        above = F.lit(share) * F.col("weight") >= limit
        now = weighed.agg(F.sum("source_size"), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight"))),
                          F.count(F.when(above, 1))).first()
        share = ((now[0] or 0) - (now[1] or 0)) / now[2] if now[2] else share
        if now[3] == full:
            break
        full = now[3]
    return weighed.select("key", "source_size", F.least(limit.cast("double"), F.lit(share) * F.col("weight")).alias("target"))


def _blocks_by_quotient(shards: DataFrame, block_words: int, max_repeats: int) -> DataFrame:
    """(key, shard, shard_size, words) after all blocks are handed out.

    Giving each block to the highest quotient equals rounding every shard's
    votes over one common divisor, so the divisor is narrowed down until the
    blocks add up. Of shards that tie for the last blocks, the first by key get them.
    """
    most = F.ceil(max_repeats * F.col("shard_size") / block_words)

    def blocks(divisor: float):
        return F.least(most, F.floor(F.col("votes") / F.lit(divisor) + 0.5))

    seats = round((shards.agg(F.sum("votes")).first()[0] or 0) / block_words)
    low, high = block_words / 4, block_words * 4.0
    for _ in range(12):
        tried = [low + (high - low) * i / 16 for i in range(17)]
        given = shards.agg(*[F.coalesce(F.sum(blocks(d)), F.lit(0)) for d in tried]).first()
        fit = max((i for i in range(17) if given[i] >= seats), default=0)
        low, high = tried[fit], tried[min(fit + 1, 16)]
        if given[fit] == seats or low == high:
            break
    shards = shards.withColumns({"blocks": blocks(low), "sure": blocks(high)})
    if given[fit] > seats:  # more shards tie at this divisor than there are blocks left
        left = seats - given[min(fit + 1, 16)]
        tied = _numbered(shards.where("blocks > sure").select("key", "shard"), "key", "shard")
        shards = join_narrow(shards, tied, ["key", "shard"], "left").withColumn(
            "blocks", F.col("sure") + F.when(F.col("rank") < left, F.col("blocks") - F.col("sure")).otherwise(0))
    return shards.select("key", "shard", "shard_size", F.least(
        F.col("blocks") * block_words, max_repeats * F.col("shard_size")).cast("long").alias("words"))
