"""Window building blocks that stay exact and balanced when one key is very busy.

A busy key's rows are dealt into short time buckets instead of one group per key.
What a bucket's windows need from before it arrives as context: the rows of the bucket
before, the rows of the bucket where the long look-back begins, and one summary
row that stands for everything between.  The windows then run once, over groups
that hold a few buckets' rows however long the look-back is.  Keys with few rows can
stay whole, which needs no context.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
CORE = "_core"
SUM = "_sum"
COUNT = "_count"


def bucket_of(t_micros: Column, bucket_micros: int) -> Column:
    return F.floor(t_micros / F.lit(bucket_micros)).cast("long")


def with_history(df: DataFrame, key: str, t_col: str, value: str, seen: Sequence[str], bucket_micros: int,
                 span: int, whole_up_to: int = 0) -> DataFrame:
    """Rows of ``df`` by (``key``, time bucket), each bucket with the history its windows need.

    A key with at most ``whole_up_to`` rows is one bucket, numbered 0, without context.

    Rows with ``_core`` true are the input, once each.  The others are context for:

    * counts over look-backs of at most one bucket,
    * sums of ``_sum`` and ``_count`` (``value`` and its non-NULL count) over look-backs of ``span`` buckets,
    * the latest earlier row of the key, and of the key with the same value of each column of ``seen``.

    Take a count or sum over a look-back as the difference of two running totals:
    older context is in both and cancels out.  Context rows keep only the columns named here.
    """
    if span < 3:
        raise ValueError("the long look-back must span at least three buckets")
    home = bucket_of(F.col(t_col), bucket_micros)
    narrow = df.withColumns({SUM: F.col(value).cast("decimal(38,8)"), COUNT: F.col(value).isNotNull().cast("long")})
    columns = narrow.columns
    places = F.array(*[F.struct((home + F.lit(step)).alias(BUCKET), F.lit(step == 0).alias(CORE)) for step in (0, 1, span)])
    if whole_up_to:
        # Each busy key stands for more than whole_up_to rows, so the broadcast is a small part of the input.
        busy = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > whole_up_to)
        narrow = narrow.join(F.broadcast(busy), F.col(key).eqNullSafe(F.col("_key")), "left")
        whole = F.array(F.struct(F.lit(0).cast("long").alias(BUCKET), F.lit(True).alias(CORE)))
        places = F.when(F.col("_rows").isNull(), whole).otherwise(places)
    context = {key, t_col, SUM, COUNT, *seen}
    rows = narrow.select(*columns, F.inline(places)).select(
        *[c if c in context else F.when(F.col(CORE), F.col(c)).alias(c) for c in columns], BUCKET, CORE)
    if whole_up_to:
        narrow = narrow.where(F.col("_rows").isNotNull())

    by = [key, *seen, BUCKET]
    whole_key = reduce(Column.__and__, [F.grouping(c) == 1 for c in seen], F.lit(True))
    per = (narrow.select(key, *seen, t_col, SUM, COUNT, home.alias(BUCKET))
           .groupingSets([[key, BUCKET], *[[key, c, BUCKET] for c in seen]], *by)
           .agg(F.grouping_id().alias("_set"), F.max(t_col).alias(t_col),
                F.when(whole_key, F.sum(SUM)).alias(SUM), F.when(whole_key, F.sum(COUNT)).alias(COUNT)))
    earlier = Window.partitionBy(key, *seen, "_set").orderBy(BUCKET)
    between = earlier.rangeBetween(1 - span, -2)
    summary = per.select(key, *seen, BUCKET, F.lit(False).alias(CORE),
                         F.max(t_col).over(earlier.rangeBetween(Window.unboundedPreceding, -2)).alias(t_col),
                         F.sum(SUM).over(between).alias(SUM), F.sum(COUNT).over(between).alias(COUNT))
    return rows.unionByName(summary.filter(F.col(t_col).isNotNull()), allowMissingColumns=True)


# Rows with the columns of a fact table that one task sorts for its windows.
ROWS_PER_TASK = 50_000


def spread(df: DataFrame, expected_rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``, so that one task gets about ``ROWS_PER_TASK`` of the expected rows at most.

    A given number of partitions is kept, while adaptive execution would join partitions by their
    compressed size, which is a small part of what they take in memory. Few rows stay as they are.
    """
    tasks = -(-expected_rows // ROWS_PER_TASK)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys) if tasks > 1 else df


def trailing_count(keys: Sequence[str], t_col: str, lookback_micros: int) -> Column:
    """Rows of the key with time in ``[t - lookback, t]`` (peers included).

    Computed as the difference of two prefix counts, each an incremental
    frame, so the cost does not grow with the frame's size.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(t_col))
    upto = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, 0))
    before = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, -(lookback_micros + 1)))
    return upto - before


def trailing_total(keys: Sequence[str], t_col: str, value: str, start_micros: int, end_micros: int) -> Column:
    """Exact sum of ``value`` over ``[t - start, t - end]`` (``start > end >= 0``), 0 when empty.

    Running totals of decimals and integers subtract without drift.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(t_col))
    upto = F.sum(value).over(w.rangeBetween(Window.unboundedPreceding, -end_micros))
    before = F.sum(value).over(w.rangeBetween(Window.unboundedPreceding, -(start_micros + 1)))
    return F.coalesce(upto, F.lit(0)) - F.coalesce(before, F.lit(0))
