"""Jobs over the transaction table: the fact table, fraud KPIs and signal profiles."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeeline.functions.columns import instant
from rupeeline.plans import transactions as tx
from rupeeline.plans.staging import stg_transactions
from rupeeline.session import ensure_utc, table_path
from rupeeline.sources.monthly import read_monthly
from rupeeline.sources.tables import published, read_landing, write_table

# Days of arrival that are added to the fact table one by one.
DAILY_FROM, DAILY_TO = "2024-12-25", "2024-12-31"


def build_transaction_features(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    txns = read_landing(spark, root, "transactions")
    return tx.transaction_features(stg_transactions(txns), expected_rows=txns.count())


def fct_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Publish the transaction fact table with recomputed fraud signals."""
    return write_table(build_transaction_features(spark, root), "fct_transactions", root)


def transaction_facts(spark: SparkSession, root: str) -> DataFrame:
    """The published transaction fact table, built first if transactions have arrived since."""
    return published(spark, root, "fct_transactions", ["transactions"], fct_transactions)


def fct_transactions_incremental(spark: SparkSession, root: str, first_day: str = DAILY_FROM, last_day: str = DAILY_TO) -> DataFrame:
    """The fact table kept current by daily updates: one for what arrived before ``first_day``, one for each day
    up to ``last_day``, and one for what arrived later.

    Each update is added to the table that the one before has stored, and is skipped if it is in there already.
    A later session goes on from the stored table.
    """
    ensure_utc(spark)
    arrivals = read_landing(spark, root, "transactions")
    day, last = date.fromisoformat(first_day), date.fromisoformat(last_day)
    table = read_monthly(spark, table_path(spark, root, "fct_transactions_daily"))
    arrived = F.col("created_at")
    table = tx.add_transactions(table, f"before {day}", stg_transactions(arrivals.where(arrived < instant(f"{day}T00:00:00Z"))))
    while day <= last:
        start, day = instant(f"{day}T00:00:00Z"), day + timedelta(days=1)
        table = tx.add_transactions(table, f"until {day}", stg_transactions(arrivals.where((arrived >= start) & (arrived < instant(f"{day}T00:00:00Z")))))
    table = tx.add_transactions(table, f"from {day}", stg_transactions(arrivals.where(arrived >= instant(f"{day}T00:00:00Z"))))
    return table.read(spark)
