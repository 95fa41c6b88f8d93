"""Bronze ingestion of all twelve landing tables, with per-table checkpoints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeeline.session import table_path
from rupeeline.sources.tables import LANDING_TABLES, table_row_counts
from rupeeline.streaming.ingest import RESCUED, ingest_by_glob, ingest_by_path


def bronze_locations(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    return table_path(spark, root, f"bronze/{name}"), table_path(spark, root, f"_checkpoints/bronze_{name}")


def ingest_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Append new landing files of every table to its bronze table and report bronze row counts.

    The landing folder holds one file per table or several that are numbered, such as ``customers_20240131_001.parquet``.
    Each may also be a folder of Parquet files.
    """
    routes = {name: f"{{{name},{name}_[0-9]*[0-9]}}.parquet" for name in LANDING_TABLES}
    locs = {name: bronze_locations(spark, root, name) for name in LANDING_TABLES}
    bronze = ingest_by_glob(spark, root, routes, {n: t for n, (t, _) in locs.items()},
                            {n: c for n, (_, c) in locs.items()})
    return table_row_counts(bronze)


# Where the files of each entity lie when customer files share a folder and change logs are nested by month.
_DELIVERY = r"customers_\d{8}_\d{6}_\d+"
SHARED_ROUTES = {
    "customers": rf"customers/{_DELIVERY}\.parquet",
    "kyc_profiles": rf"customers/{_DELIVERY}_kyc\.parquet",
    "credit_profiles": rf"customers/{_DELIVERY}_credit\.parquet",
    "cdc_loan_status": r"cdc/loan_status/.+\.parquet",
    "cdc_customer_updates": r"cdc/customer_updates/.+\.parquet",
}


def ingest_shared_folders(spark: SparkSession, landing: str) -> DataFrame:
    """Append the new files of a shared landing tree to their bronze tables; report each table's rows and those set aside."""
    targets = {name: bronze_locations(spark, landing, f"shared/{name}")[0] for name in SHARED_ROUTES}
    bronze = ingest_by_path(spark, landing, SHARED_ROUTES, targets, table_path(spark, landing, "_checkpoints/bronze_shared"))
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.count(RESCUED).alias("rescued_rows"))
              for name, df in bronze.items()]
    return reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame([], "table_name string, row_count long, rescued_rows long")
