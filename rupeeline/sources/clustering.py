"""Compact, co-located rewrites of a table (data skipping by sort order)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rupeeline.sources.tables import new_version, release_version

# One task sorts the rows of a file, which take about nine times its size in memory.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Each key is dealt into two to this power ranges.
RANGE_DIGITS = 6


def input_bytes(df: DataFrame) -> int:
    """Estimated size of ``df``: for a plain scan, that of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def cluster_table(df: DataFrame, keys: Sequence[str], target: str,
                  target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite ``df`` as a new version of ``target``, range-partitioned and sorted by ``keys``.

    Rows are unchanged.  Range partitioning on the full key list splits a busy
    leading key across files by the next key, each file holds a contiguous key
    range (tight Parquet min/max statistics), and the file count follows the
    input size so files stay large.
    """
    files = max(1, math.ceil(input_bytes(df) / target_file_bytes))
    order = [F.col(k).asc_nulls_last() for k in keys]
    return _write(df.repartitionByRange(files, *order).sortWithinPartitions(*order), target)


def cluster_table_evenly(df: DataFrame, keys: Sequence[str], target: str, files: int) -> DataFrame:
    """Rewrite ``df`` as a new version of ``target`` in which a filter on any one of ``keys`` skips most files.

    Rows are ordered along a curve that passes through neighbouring ranges of all keys: each key's values
    are dealt into ranges of about equal size, and the binary digits of the ranges' numbers are interleaved.
    A value that very many rows have is split by the other keys. Rows are unchanged.
    """
    ranges = [_range_number(df, key) for key in keys]
    digits = [F.shiftright(number, bit).bitwiseAND(F.lit(1)) for bit in reversed(range(RANGE_DIGITS)) for number in ranges]
    curve = reduce(lambda code, digit: F.shiftleft(code, 1).bitwiseOR(digit), digits, F.lit(0).cast("long"))
    order = ["_curve", *[F.col(k).asc_nulls_last() for k in keys]]
    placed = df.withColumn("_curve", curve).repartitionByRange(files, *order).sortWithinPartitions(*order)
    return _write(placed.drop("_curve"), target)


def _range_number(df: DataFrame, key: str) -> Column:
    """Number of the range that a row's ``key`` falls into, in order; NULL is in the first."""
    dealt = df.select(key).where(F.col(key).isNotNull()).repartitionByRange(2 ** RANGE_DIGITS, key)
    starts = dealt.groupBy(F.spark_partition_id()).agg(F.min(key).alias("start")).select("start").orderBy("start").collect()
    reached = [(F.col(key) >= F.lit(r.start)).cast("long") for r in starts[1:]]
    return F.coalesce(reduce(Column.__add__, reached, F.lit(0).cast("long")), F.lit(0))


def _write(df: DataFrame, target: str) -> DataFrame:
    version = new_version(target)
    df.write.parquet(version)
    release_version(df.sparkSession, version)
    return df.sparkSession.read.parquet(version)


def file_ranges(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """For each file of a scan: its name, rows, and the smallest and largest value of each column, named first_ and last_."""
    ends = [f(column).alias(f"{place}_{name}") for name, column in columns.items() for place, f in (("first", F.min), ("last", F.max))]
    return df.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"), *ends)
