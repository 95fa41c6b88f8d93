"""Typed staging projections: one cast-and-rename ``select`` per landing table.

Staging neither filters nor deduplicates; repeated and dirty rows flow on so
that the quality rules can report them.  Undeclared columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeeline.plans.schemas import STAGING_RENAMES, columns


def stage(df: DataFrame, table: str) -> DataFrame:
    """Cast every declared column of ``table`` to its type, renamed for staging."""
    renames = STAGING_RENAMES.get(table, {})
    return df.select(*[F.col(f"`{name}`").cast(dtype).alias(renames.get(name, name))
                       for name, dtype in columns(table)])


def stg_customers(df: DataFrame) -> DataFrame:
    return stage(df, "customers")


def stg_kyc_profiles(df: DataFrame) -> DataFrame:
    return stage(df, "kyc_profiles")


def stg_credit_profiles(df: DataFrame) -> DataFrame:
    return stage(df, "credit_profiles")


def stg_loan_applications(df: DataFrame) -> DataFrame:
    return stage(df, "loan_applications")


def stg_bureau_pulls(df: DataFrame) -> DataFrame:
    return stage(df, "bureau_pulls")


def stg_underwriting_decisions(df: DataFrame) -> DataFrame:
    return stage(df, "underwriting_decisions")


def stg_disbursements(df: DataFrame) -> DataFrame:
    return stage(df, "disbursements")


def stg_repayment_schedules(df: DataFrame) -> DataFrame:
    return stage(df, "repayment_schedules")


def stg_repayment_events(df: DataFrame) -> DataFrame:
    return stage(df, "repayment_events")


def stg_nach_bounces(df: DataFrame) -> DataFrame:
    return stage(df, "nach_bounces")


def stg_transactions(df: DataFrame) -> DataFrame:
    """All 42 columns; the seven supplied fraud signals get the suffix ``_source``."""
    return stage(df, "transactions")


def stg_loan_personal_detail(df: DataFrame) -> DataFrame:
    return stage(df, "loan_personal_detail")


def stg_loan_home_detail(df: DataFrame) -> DataFrame:
    return stage(df, "loan_home_detail")


def stg_loan_auto_detail(df: DataFrame) -> DataFrame:
    return stage(df, "loan_auto_detail")


def stg_credit_card_detail(df: DataFrame) -> DataFrame:
    return stage(df, "credit_card_detail")


def stg_cdc_loan_status(df: DataFrame) -> DataFrame:
    """The change log with its four metadata columns renamed."""
    return stage(df, "cdc_loan_status")


def stg_cdc_customer_updates(df: DataFrame) -> DataFrame:
    return stage(df, "cdc_customer_updates")


STAGERS = {
    "customers": stg_customers,
    "kyc_profiles": stg_kyc_profiles,
    "credit_profiles": stg_credit_profiles,
    "loan_applications": stg_loan_applications,
    "bureau_pulls": stg_bureau_pulls,
    "underwriting_decisions": stg_underwriting_decisions,
    "disbursements": stg_disbursements,
    "repayment_schedules": stg_repayment_schedules,
    "repayment_events": stg_repayment_events,
    "nach_bounces": stg_nach_bounces,
    "transactions": stg_transactions,
    "loan_personal_detail": stg_loan_personal_detail,
    "loan_home_detail": stg_loan_home_detail,
    "loan_auto_detail": stg_loan_auto_detail,
    "credit_card_detail": stg_credit_card_detail,
    "cdc_loan_status": stg_cdc_loan_status,
    "cdc_customer_updates": stg_cdc_customer_updates,
}
