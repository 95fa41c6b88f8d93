"""Reading landing tables and publishing results as Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeeline.session import ensure_utc, table_path

# The twelve landing tables delivered by the lender's source systems.
LANDING_TABLES = (
    "customers", "loan_applications", "bureau_pulls", "underwriting_decisions",
    "disbursements", "repayment_events", "nach_bounces", "transactions",
    "loan_home_detail", "credit_card_detail", "cdc_loan_status", "cdc_customer_updates",
)


def landing_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landing table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(landing_path(root, name))


class Landing:
    """Lazy accessor for the landing tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_landing(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.root, name)


def new_version(base: str) -> str:
    """A folder below ``base`` that no other writer uses; names sort by time."""
    return f"{base.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def release_version(spark: SparkSession, version: str) -> None:
    """Make a completely written version folder the current one of its table or model.

    Its marker has a folder of its own, so that jobs which publish at the same time don't share one.
    """
    base, name = version.rsplit("/", 1)
    spark.createDataFrame([(name,)], "value string").coalesce(1).write.text(f"{base}/versions/{name}")


def current_version(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest released version, or None if nothing was released yet."""
    try:
        released = spark.read.option("recursiveFileLookup", "true").text(f"{base.rstrip('/')}/versions")
        newest = released.agg(F.max("value")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return f"{base.rstrip('/')}/{newest}" if newest else None


def write_table(df: DataFrame, name: str, root: str, path: str | None = None,
                partition_by: Iterable[str] | None = None) -> DataFrame:
    """Publish ``df`` as a new version of a Parquet table and return a scan of it.

    Files of earlier versions stay, so readers keep what they opened while others
    publish. Removing old versions is left to the storage's retention rules.
    Returning the scan cuts the lineage: later stages re-read the written files
    instead of recomputing the plan, so a lost executor costs one file read.
    """
    spark = df.sparkSession
    target = new_version(path or table_path(spark, root, name))
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    release_version(spark, target)
    return spark.read.parquet(target)


def read_table(spark: SparkSession, name: str, root: str, path: str | None = None) -> DataFrame | None:
    """Scan the current version of a published table; None if there is none."""
    version = current_version(spark, path or table_path(spark, root, name))
    return spark.read.parquet(version) if version else None


def up_to_date(spark: SparkSession, version: str, root: str, sources: Iterable[str]) -> bool:
    """Whether a version was begun after the newest file of each landing table in ``sources`` arrived."""
    arrived = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([landing_path(root, name) for name in sources])
               .agg(F.date_format(F.max("modificationTime"), "yyyyMMdd'T'HHmmssSSSSSS")).first()[0])
    return arrived is None or version.rsplit("/", 1)[-1].split("-")[0] > arrived


def published(spark: SparkSession, root: str, name: str, sources: Iterable[str], publish: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """The published table ``name``; it is built and published first if there is none newer than the landing tables it comes from."""
    ensure_utc(spark)
    version = current_version(spark, table_path(spark, root, name))
    if version and up_to_date(spark, version, root, sources):
        return spark.read.parquet(version)
    return publish(spark, root)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, one row per table, as one distributed union."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
