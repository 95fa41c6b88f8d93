"""Data-quality jobs: rule violations, the violation log and KPIs, declared tests and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeeline.functions.columns import calendar_date, instant
from rupeeline.plans import quality as dq
from rupeeline.plans.staging import STAGERS
from rupeeline.session import ensure_utc
from rupeeline.sources.tables import read_landing, write_table

# The run's clock in tests and reports: the first instant after the data span.
AS_OF = "2025-01-01T00:00:00Z"

RULE_TABLES = ("customers", "transactions", "bureau_pulls", "loan_applications", "disbursements",
               "loan_home_detail", "cdc_customer_updates", "cdc_loan_status")


def _staged(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    ensure_utc(spark)
    return {n: STAGERS[n](read_landing(spark, root, n)) for n in names}


def _raw(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    ensure_utc(spark)
    return {n: read_landing(spark, root, n) for n in names}


def pan_checksum_failure(spark: SparkSession, root: str) -> DataFrame:
    return dq.pan_checksum_failure(_staged(spark, root, ["customers"])["customers"])


def underage_customer(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return dq.underage_customer(_staged(spark, root, ["customers"])["customers"], calendar_date(as_of))


def duplicate_txn_diff_amount(spark: SparkSession, root: str) -> DataFrame:
    return dq.duplicate_txn_diff_amount(_staged(spark, root, ["transactions"])["transactions"])


def cibil_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    return dq.cibil_out_of_range(_staged(spark, root, ["bureau_pulls"])["bureau_pulls"])


def missing_required_field(spark: SparkSession, root: str) -> DataFrame:
    return dq.missing_required_field(_staged(spark, root, ["loan_applications"])["loan_applications"])


def invalid_ifsc(spark: SparkSession, root: str) -> DataFrame:
    return dq.invalid_ifsc(_staged(spark, root, ["disbursements"])["disbursements"])


def utr_collision(spark: SparkSession, root: str) -> DataFrame:
    return dq.utr_collision(_staged(spark, root, ["disbursements"])["disbursements"])


def ltv_breach(spark: SparkSession, root: str) -> DataFrame:
    return dq.ltv_breach(_staged(spark, root, ["loan_home_detail"])["loan_home_detail"])


def future_timestamp(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return dq.future_timestamp(_staged(spark, root, ["transactions"])["transactions"], instant(as_of))


def orphan_cdc_customer(spark: SparkSession, root: str) -> DataFrame:
    t = _staged(spark, root, ["cdc_customer_updates", "customers"])
    return dq.orphan_cdc_customer(t["cdc_customer_updates"], t["customers"])


def state_jump_violation(spark: SparkSession, root: str) -> DataFrame:
    return dq.state_jump_violation(_staged(spark, root, ["cdc_loan_status"])["cdc_loan_status"])


def negative_amount(spark: SparkSession, root: str) -> DataFrame:
    return dq.negative_amount(_staged(spark, root, ["transactions"])["transactions"])


def build_dq_violations(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return dq.dq_violations(_staged(spark, root, RULE_TABLES), instant(as_of), calendar_date(as_of))


def dq_violations(spark: SparkSession, root: str) -> DataFrame:
    """Publish the violation log of all twelve rules."""
    return write_table(build_dq_violations(spark, root), "dq_violations", root)


def kpi_dq_violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Publish violation counts and shares per rule and table."""
    kpi = write_table(dq.kpi_dq_violation_summary(dq_violations(spark, root)), "kpi_dq_violation_summary", root)
    return kpi.orderBy(F.col("violation_count").desc(), "violation_type", "source_table")


def run_data_tests(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Run the twenty declared tests; publishes the transaction features they check."""
    from rupeeline.jobs.transactions import transaction_facts
    tables = _staged(spark, root, ["customers", "loan_applications", "disbursements", "transactions",
                                   "loan_home_detail", "cdc_customer_updates"])
    tables["transaction_features"] = transaction_facts(spark, root)
    return dq.run_data_tests(tables, instant(as_of), calendar_date(as_of))


def business_rule_checks(spark: SparkSession, root: str, as_of: str = AS_OF, tolerance: float = 0.01) -> DataFrame:
    t = _staged(spark, root, ["transactions", "bureau_pulls", "underwriting_decisions", "disbursements",
                              "repayment_events"])
    return dq.business_rule_checks(t, instant(as_of), tolerance)


def accepted_values_check(spark: SparkSession, root: str) -> DataFrame:
    return dq.accepted_values_check(_raw(spark, root, ["loan_applications", "customers", "underwriting_decisions",
                                                       "cdc_loan_status", "cdc_customer_updates"]))


def source_freshness(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return dq.source_freshness(_raw(spark, root, list(dq.FRESHNESS_COLUMNS)), instant(as_of))
