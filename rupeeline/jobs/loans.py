"""Jobs that build and publish the loan and customer tables from a landing folder.

Each job takes the session and the landing root, reads only the tables it
needs, and returns the published (or lazily defined) result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeeline.functions.columns import instant
from rupeeline.operators.history import as_of, changed_since, versions_of
from rupeeline.plans import customers as cust
from rupeeline.plans import loans
from rupeeline.plans.staging import STAGERS
from rupeeline.session import ensure_utc, table_path
from rupeeline.sources.clustering import cluster_table, cluster_table_evenly, file_ranges
from rupeeline.sources.tables import published, read_landing, read_table, write_table

# Instants of the two customer snapshot runs.
SNAPSHOT_RUNS = ("2024-01-01T00:00:00Z", "2025-01-01T00:00:00Z")
# Landing tables that the loan dimension is built from.
LOAN_SOURCES = ("cdc_loan_status", "disbursements", "loan_applications", "underwriting_decisions")
# Instants of the runs behind the history of customer versions, and the one that it is read at by default.
QUARTERLY_RUNS = ("2024-01-01T00:00:00Z", "2024-04-01T00:00:00Z", "2024-07-01T00:00:00Z", "2024-10-01T00:00:00Z", "2025-01-01T00:00:00Z")
CUSTOMERS_AT = "2024-06-15T00:00:00Z"
AS_OF_INSTANT = "2024-06-30T23:59:59Z"


def staged(spark: SparkSession, root: str, table: str) -> DataFrame:
    return STAGERS[table](read_landing(spark, root, table))


def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root, "transactions")


def stg_cdc_loan_status(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root, "cdc_loan_status")


def stg_cdc_customer_updates(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root, "cdc_customer_updates")


def build_dim_loan_account(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return loans.dim_loan_account(staged(spark, root, "cdc_loan_status"), staged(spark, root, "disbursements"),
                                  staged(spark, root, "loan_applications"),
                                  staged(spark, root, "underwriting_decisions"))


def dim_loan_account(spark: SparkSession, root: str) -> DataFrame:
    """Publish the loan dimension (type-2 history with static terms)."""
    return write_table(build_dim_loan_account(spark, root), "dim_loan_account", root)


def loan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The published loan dimension, built first if the landing tables have changed since."""
    return published(spark, root, "dim_loan_account", LOAN_SOURCES, dim_loan_account)


def loan_status_jumps(spark: SparkSession, root: str) -> DataFrame:
    return loans.loan_status_jumps(staged(spark, root, "cdc_loan_status"))


def loan_status_as_of(spark: SparkSession, root: str, ts: str = AS_OF_INSTANT) -> DataFrame:
    return loans.loan_status_as_of(staged(spark, root, "cdc_loan_status"), instant(ts))


def dim_credit_card(spark: SparkSession, root: str) -> DataFrame:
    dim = loans.dim_credit_card(staged(spark, root, "credit_card_detail"), loan_accounts(spark, root))
    return write_table(dim, "dim_credit_card", root)


def dim_loan_home(spark: SparkSession, root: str) -> DataFrame:
    dim = loans.dim_loan_home(staged(spark, root, "loan_home_detail"), loan_accounts(spark, root))
    return write_table(dim, "dim_loan_home", root)


def publish_dim_loan_personal(spark: SparkSession, root: str, detail: DataFrame) -> DataFrame:
    """Publish the personal-loan dimension from a staged personal-loan detail table."""
    return write_table(loans.dim_loan_personal(detail, loan_accounts(spark, root)), "dim_loan_personal", root)


def publish_dim_loan_auto(spark: SparkSession, root: str, detail: DataFrame) -> DataFrame:
    """Publish the auto-loan dimension from a staged auto-loan detail table."""
    return write_table(loans.dim_loan_auto(detail, loan_accounts(spark, root)), "dim_loan_auto", root)


def dim_loan_personal(spark: SparkSession, root: str) -> DataFrame:
    return publish_dim_loan_personal(spark, root, staged(spark, root, "loan_personal_detail"))


def dim_loan_auto(spark: SparkSession, root: str) -> DataFrame:
    return publish_dim_loan_auto(spark, root, staged(spark, root, "loan_auto_detail"))


def fct_repayment_events(spark: SparkSession, root: str) -> DataFrame:
    fct = loans.fct_repayment_events(staged(spark, root, "repayment_events"), loan_accounts(spark, root))
    return write_table(fct, "fct_repayment_events", root)


def fct_nach_bounces(spark: SparkSession, root: str) -> DataFrame:
    fct = loans.fct_nach_bounces(staged(spark, root, "nach_bounces"), loan_accounts(spark, root))
    return write_table(fct, "fct_nach_bounces", root)


def kpi_portfolio_default_rate(spark: SparkSession, root: str) -> DataFrame:
    kpi = loans.kpi_portfolio_default_rate(loan_accounts(spark, root))
    return write_table(kpi, "kpi_portfolio_default_rate", root).orderBy("loan_type")


def customer_history(spark: SparkSession, root: str, runs: Sequence[str] = SNAPSHOT_RUNS) -> DataFrame:
    """The customer history after the given snapshot runs, oldest first.

    The history after each run is stored in the run's own folder. A run that is stored
    is not repeated, so a later session adds a run by naming it after the earlier ones.
    The last run sees the customers as they are, earlier ones those updated before the run.
    """
    ensure_utc(spark)
    customers = staged(spark, root, "customers")
    base = table_path(spark, root, "customer_snapshot")
    history = None
    for run in runs:
        folder = f"{base}/run_{run.replace('-', '').replace(':', '')}"
        stored = read_table(spark, "customer_snapshot", root, path=folder)
        if stored is None:
            run_at = instant(run)
            merged = cust.customer_snapshot_run(history, customers, run_at, cutoff=run_at if run != runs[-1] else None)
            stored = write_table(merged, "customer_snapshot", root, path=folder)
        history = stored
    return history


def customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return customer_history(spark, root)


def customer_versions(spark: SparkSession, root: str, runs: Sequence[str] = QUARTERLY_RUNS) -> DataFrame:
    """Every version of every customer, from snapshot runs that each append what they find changed.

    A run sees the customers updated before its instant. A run that is stored is not repeated,
    so a later session adds one by naming it after the earlier ones.
    """
    ensure_utc(spark)
    customers, base, log = staged(spark, root, "customers"), table_path(spark, root, "customer_versions"), None
    for run in runs:
        folder = f"{base}/run_{run.replace('-', '').replace(':', '')}"
        opened = read_table(spark, "customer_versions", root, path=folder)
        if opened is None:
            seen = cust.snapshot_rows(customers, instant(run))
            opened = write_table(changed_since(log, seen, "customer_id", cust.SNAPSHOT_CHECK_COLUMNS, instant(run)), "customer_versions", root, path=folder)
        log = opened if log is None else log.unionByName(opened)
    return versions_of(log, "customer_id")


def customer_as_of(spark: SparkSession, root: str, ts: str = CUSTOMERS_AT, runs: Sequence[str] = QUARTERLY_RUNS) -> DataFrame:
    """Attributes of each customer in force at ``ts``, and how many versions the customer has by now."""
    return as_of(customer_versions(spark, root, runs), instant(ts)).select(
        "customer_id", *cust.SNAPSHOT_CHECK_COLUMNS, "valid_from", "valid_to", "versions")


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Publish the customer dimension: every version that the change log records."""
    ensure_utc(spark)
    return write_table(cust.dim_customer(staged(spark, root, "cdc_customer_updates"), staged(spark, root, "customers")), "dim_customer", root)


def kpi_npa_by_persona(spark: SparkSession, root: str) -> DataFrame:
    kpi = loans.kpi_npa_by_persona(loan_accounts(spark, root), customer_history(spark, root))
    return write_table(kpi, "kpi_npa_by_persona", root).orderBy(F.col("npa_rate").desc_nulls_last(),
                                                          F.col("persona").asc_nulls_last())


def monthly_default_rate(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return loans.monthly_default_rate(staged(spark, root, "cdc_loan_status"), staged(spark, root, "disbursements"),
                                      staged(spark, root, "loan_applications"))


def masked_customers(spark: SparkSession, root: str, authorized: bool = False) -> DataFrame:
    return cust.masked_customers(staged(spark, root, "customers"), authorized)


def cluster_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite transactions ordered by (customer_id, transaction_date) in few large files."""
    return cluster_table(read_landing(spark, root, "transactions"), ["customer_id", "transaction_date"],
                         table_path(spark, root, "transactions_clustered"))


def transactions_two_way_layout(spark: SparkSession, root: str, files: int = 64) -> DataFrame:
    """Rewrite transactions so that a filter on customer or on date alone skips most files; report what each file holds."""
    copy = cluster_table_evenly(read_landing(spark, root, "transactions"), ["customer_id", "transaction_date"],
                                table_path(spark, root, "transactions_two_way"), files)
    return file_ranges(copy, {"customer": "customer_id", "date": "transaction_date"})
