"""Jobs on how the loan book moves, and the credit state behind each application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rupeeline.jobs.loans import staged
from rupeeline.plans import trends
from rupeeline.session import ensure_utc
from rupeeline.sources.tables import write_table


def loan_status_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return trends.loan_status_roll_rates(staged(spark, root, "cdc_loan_status"))


def vintage_default_curve(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return trends.vintage_default_curve(staged(spark, root, "disbursements"), staged(spark, root, "cdc_loan_status"))


def application_credit_state(spark: SparkSession, root: str) -> DataFrame:
    """Publish the credit features of every application as they stood when it was submitted."""
    ensure_utc(spark)
    features = trends.application_credit_state(staged(spark, root, "loan_applications"), staged(spark, root, "credit_profiles"))
    return write_table(features, "application_credit_state", root)
