"""Jobs that publish the lookup functions and answer them for every key in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rupeeline.plans import lookups as lk
from rupeeline.sources.tables import read_landing


def get_dq_summary(spark: SparkSession, root: str) -> DataFrame:
    from rupeeline.jobs.quality import kpi_dq_violation_summary
    lk.register(spark, {"kpi_dq_violation_summary": kpi_dq_violation_summary(spark, root)}, [lk.GET_DQ_SUMMARY])
    return spark.sql("SELECT * FROM get_dq_summary()")


def get_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    from rupeeline.jobs.fraud import kpi_fraud_incidence
    from rupeeline.jobs.loans import kpi_npa_by_persona, kpi_portfolio_default_rate
    summary = lk.portfolio_summary(kpi_portfolio_default_rate(spark, root), kpi_fraud_incidence(spark, root),
                                   kpi_npa_by_persona(spark, root))
    lk.register(spark, {"portfolio_summary": summary}, [lk.GET_PORTFOLIO_SUMMARY])
    return spark.sql("SELECT * FROM get_portfolio_summary()")


def get_fraud_score(spark: SparkSession, root: str) -> DataFrame:
    """Call the fraud lookup for every distinct transaction id (a LATERAL join)."""
    from rupeeline.jobs.fraud import score_fraud
    lk.register(spark, {"fraud_predictions": score_fraud(spark, root),
                        "landing_transactions": read_landing(spark, root, "transactions")}, [lk.GET_FRAUD_SCORE])
    return spark.sql("SELECT f.* FROM (SELECT DISTINCT transaction_id FROM landing_transactions) ids, "
                     "LATERAL get_fraud_score(ids.transaction_id) f")


def get_loan_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Call the risk-score lookup for every disbursed loan."""
    from rupeeline.jobs.delinquency import score_delinquency
    lk.register(spark, {"loan_risk_scores": score_delinquency(spark, root),
                        "landing_disbursements": read_landing(spark, root, "disbursements")},
                [lk.GET_LOAN_RISK_SCORE])
    return spark.sql("SELECT f.* FROM (SELECT DISTINCT loan_account_id FROM landing_disbursements) ids, "
                     "LATERAL get_loan_risk_score(ids.loan_account_id) f")


def get_loan_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """Call the risk-factor lookup for every disbursed loan."""
    from rupeeline.jobs.loans import customer_history, loan_accounts
    factors = lk.loan_risk_factors(loan_accounts(spark, root), customer_history(spark, root))
    lk.register(spark, {"loan_risk_factors": factors,
                        "landing_disbursements": read_landing(spark, root, "disbursements")},
                [lk.GET_LOAN_RISK_FACTORS])
    return spark.sql("SELECT f.* FROM (SELECT DISTINCT loan_account_id FROM landing_disbursements) ids, "
                     "LATERAL get_loan_risk_factors(ids.loan_account_id) f")


def pii_masking_functions(spark: SparkSession, root: str) -> DataFrame:
    """Register the SQL masking functions and show the customer history as both kinds of caller see it."""
    from rupeeline.jobs.loans import customer_history
    lk.register_masking(spark)
    return spark.sql("""SELECT customer_id, valid_from,
       mask_pan(pan_number, false) AS pan_masked, mask_aadhaar(aadhaar_last4, false) AS aadhaar_masked,
       mask_pan(pan_number, true) AS pan_clear, mask_aadhaar(aadhaar_last4, true) AS aadhaar_clear
FROM {history}""", history=customer_history(spark, root))
