"""Tables kept by month, of which an update rewrites only the months it touches.

A version lists, for each month, the folder that holds its rows. Untouched months
keep the folders of earlier versions, so an update writes no more than it changes,
while readers of an earlier version see that version whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rupeeline.sources.tables import current_version, new_version, release_version

MONTH = "_month"


@dataclass(frozen=True)
class MonthlyTable:
    """One version of a table: the folder of each month's rows and of their summary, and the updates it contains."""

    base: str
    folders: dict[str, dict[int, str]] = field(default_factory=dict)
    updates: tuple[str, ...] = ()

    def months(self) -> list[int]:
        return sorted(self.folders.get("rows", {}))

    def read(self, spark: SparkSession, months: Iterable[int] | None = None, part: str = "rows") -> DataFrame | None:
        """The rows of the given months (default: all), or None if they have none."""
        found = self.folders.get(part, {})
        folders = [found[m] for m in (self.months() if months is None else months) if m in found]
        return spark.read.parquet(*folders) if folders else None


def read_monthly(spark: SparkSession, base: str) -> MonthlyTable:
    """The current version of the table at ``base``; an empty one if nothing was released yet."""
    version = current_version(spark, base)
    if version is None:
        return MonthlyTable(base)
    stored = json.loads(spark.read.text(f"{version}/list").first()[0])
    folders = {part: {int(month): folder for month, folder in found.items()} for part, found in stored["folders"].items()}
    return MonthlyTable(base, folders, tuple(stored["updates"]))


def replace_months(table: MonthlyTable, update: str, rows: DataFrame, summarize: Callable[[DataFrame], DataFrame]) -> MonthlyTable:
    """A new version in which ``rows`` replace the months that they fall into.

    ``rows`` has a column ``_month``, a number that orders months and isn't stored in the files.
    ``summarize`` turns written rows with that column into a smaller table, kept as the part "summary".
    """
    spark, version = rows.sparkSession, new_version(table.base)
    folders = {part: dict(found) for part, found in table.folders.items()}
    for part, content in (("rows", lambda: rows), ("summary", lambda: summarize(spark.read.parquet(f"{version}/rows")))):
        # Rebalancing splits large months and joins small ones, so that files are even.
        content().hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(f"{version}/{part}")
        months = [r[0] for r in spark.read.parquet(f"{version}/{part}").select(MONTH).distinct().collect()]
        folders.setdefault(part, {}).update({month: f"{version}/{part}/{MONTH}={month}" for month in months})
    updates = (*table.updates, update)
    stored = json.dumps({"folders": folders, "updates": updates})
    spark.createDataFrame([(stored,)], "value string").coalesce(1).write.text(f"{version}/list")
    release_version(spark, version)
    return MonthlyTable(table.base, folders, updates)
