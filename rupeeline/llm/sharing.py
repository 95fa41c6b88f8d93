"""Shared steps of the corpus operators: cutting lineage and joins with a checked broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from rupeeline.session import checkpoint_dir

BROADCAST_ROWS = 2_000_000
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Results that are written in this block leave no shuffle files behind.

    Spark otherwise keeps them until the driver collects its garbage, which with much memory is long after
    the disks are full.
    """
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the files again, so a lost executor costs no recomputation
    and a plan that is used twice runs once. Its shuffle files are removed.
    """
    checkpoint_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint()  # a plan keeps the setting that it was made with


def join_narrow(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner",
                max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a wide table with a narrow one of a few numbers per row.

    The right side is counted first: up to ``max_rows`` rows it is broadcast, so
    the wide side is not shuffled; beyond that both sides are shuffled.
    """
    small = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if small else right, on, how)


def join_hot(left: DataFrame, right: DataFrame, on: str, rows: str, share: int = 10_000) -> DataFrame:
    """Inner join with ``right``, which has one row per key and in ``rows`` how many rows of ``left`` have that key.

    Keys with more than one in ``share`` of all rows are joined by broadcast, so none of
    them fills a task. There are fewer than ``share`` of them, whatever the size of the data.
    All other keys are shuffled. Both sides are read twice. The column ``rows`` is dropped.
    """
    total = right.agg(F.sum(rows)).first()[0] or 0
    is_hot = F.col(rows) * share > total
    hot, rest = right.where(is_hot).drop(rows), right.where(~is_hot).drop(rows)
    others = left.join(F.broadcast(hot.select(on)), on, "left_anti")
    return left.join(F.broadcast(hot), on).unionByName(others.join(rest, on))


def shuffle_width(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def grouped_by_number(df: DataFrame, number: str, groups: int) -> GroupedData:
    """``df`` grouped by a column of numbers from 0 to ``groups`` - 1, each group in a task of its own."""
    return df.repartitionById(groups, number).groupBy(number)
