"""Join patterns: enrichment with current versions, anti-joins, as-of and band joins.

None of them broadcasts a side whose size grows with the data; adaptive
execution turns a sort-merge join into a broadcast at run time when the
measured side is small, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rupeeline.operators.windows import spread


def enrich_with_current(df: DataFrame, history: DataFrame, left_key: str, right_key: str,
                        cols: Sequence[str]) -> DataFrame:
    """Left join to the open versions; unmatched rows stay with NULLs.

    Several open versions of one key (static fan-out) give several rows.
    """
    current = history.filter(F.col("is_current")).select(F.col(right_key).alias("_rk"), *cols)
    return df.join(current, df[left_key] == current["_rk"], "left").drop("_rk")


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
            null_is_orphan: bool = True) -> DataFrame:
    """Child rows whose key has no parent row (``left_anti``)."""
    keys = parent.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull())
    missing = child.join(keys, child[child_key] == keys["_pk"], "left_anti")
    return missing if null_is_orphan else missing.filter(F.col(child_key).isNotNull())


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row.

    The right side is a global aggregate, one row by construction, so the
    broadcast is bounded.
    """
    return df.crossJoin(F.broadcast(total))


def asof_max(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
             value: str, out: str, default: int | float = 0, expected_rows: int = 0) -> DataFrame:
    """Per left row, the maximum ``value`` of right rows of the same key dated on or before it.

    Both sides are unioned into one stream per key and a running ``max`` over
    a RANGE frame is read at the left rows: no nested-loop or band join.
    Right rows sort before left rows of the same date, so "on or before" holds.
    With ``expected_rows``, their number bounds what one task gets.
    """
    left_cols = left.columns
    l = left.select(*[F.col(c) for c in left_cols],
                    F.col(left_ts).alias("_t"), F.lit(1).alias("_side"),
                    F.lit(None).cast(right.schema[value].dataType).alias("_v"))
    r = right.select(*[F.lit(None).cast(left.schema[c].dataType).alias(c) if c != key else F.col(key).alias(c)
                       for c in left_cols],
                     F.col(right_ts).alias("_t"), F.lit(0).alias("_side"), F.col(value).alias("_v"))
    w = (Window.partitionBy(key).orderBy(F.col("_t"), F.col("_side"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spread(l.unionByName(r), expected_rows, key)
            .filter(F.col("_t").isNotNull() | (F.col("_side") == 1))
            .withColumn(out, F.coalesce(F.max("_v").over(w), F.lit(default)))
            .filter(F.col("_side") == 1)
            .select(*left_cols, out))


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, value: str) -> DataFrame:
    """Per left row, ``value`` of the latest right row of the same key at or before it, else NULL.

    Both sides are read in time order per key, so there is no band join.  Left rows
    without a key match nothing and are spread over all tasks.
    """
    l = left.withColumns({"_t": F.col(left_ts), "_side": F.lit(1)})
    r = (right.filter(F.col(key).isNotNull() & F.col(right_ts).isNotNull())
         .select(key, value, F.col(right_ts).alias("_t"), F.lit(0).alias("_side")))
    rows = l.unionByName(r, allowMissingColumns=True)
    spread = F.when(F.col(key).isNull(), F.xxhash64(*left.columns))
    w = Window.partitionBy(key, spread).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn(value, F.last(value, ignorenulls=True).over(w))
            .filter(F.col("_side") == 1).select(*left.columns, value))


def forward_label(events: DataFrame, key: str, seq: str, status: str, bad: Sequence[str],
                  horizon: int = 3, label: str = "label", future_count: str = "future_rows") -> DataFrame:
    """Label each row 1 when a row numbered ``seq+1 .. seq+horizon`` of its key is bad.

    Also counts those future rows.  A RANGE frame on the sequence number
    replaces the band self-join on ``seq + 1 .. seq + horizon``.
    """
    w = Window.partitionBy(key).orderBy(F.col(seq)).rangeBetween(1, horizon)
    is_bad = F.when(F.col(status).isin(*bad), 1).otherwise(0)
    return (events.withColumn(label, F.coalesce(F.max(is_bad).over(w), F.lit(0)).cast("int"))
            .withColumn(future_count, F.count(F.lit(1)).over(w)))
