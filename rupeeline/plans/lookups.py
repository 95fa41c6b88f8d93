"""SQL functions for analysts and tools: masking scalars and lookup table functions.

Table functions read published tables registered as views, so a call with a
literal key becomes a filtered scan (the key filter reaches the Parquet
reader), and a ``LATERAL`` call over a key column is planned as a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeeline.operators.history import current_rows
from rupeeline.operators.joins import enrich_with_current

MASK_FUNCTIONS = (
    """CREATE OR REPLACE TEMPORARY FUNCTION mask_pan(value STRING, authorized BOOLEAN) RETURNS STRING
RETURN CASE WHEN authorized THEN value WHEN value IS NULL THEN NULL
            ELSE concat('XXXXXX', substring(value, 7, 4)) END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION mask_aadhaar(value STRING, authorized BOOLEAN) RETURNS STRING
RETURN CASE WHEN authorized THEN value ELSE 'XXXX' END""",
)

GET_LOAN_RISK_SCORE = """CREATE OR REPLACE TEMPORARY FUNCTION get_loan_risk_score(loan_id STRING)
RETURNS TABLE (loan_account_id STRING, escalation_probability DOUBLE, loan_status_at_event STRING,
               dpd_at_event INT)
RETURN SELECT loan_account_id, escalation_probability, loan_status_at_event, dpd_at_event
FROM loan_risk_scores WHERE loan_account_id = loan_id"""

GET_LOAN_RISK_FACTORS = """CREATE OR REPLACE TEMPORARY FUNCTION get_loan_risk_factors(loan_id STRING)
RETURNS TABLE (loan_account_id STRING, loan_type STRING, persona STRING, cibil_score_at_decision INT,
               consecutive_missed INT, current_dpd INT, dpd_category STRING)
RETURN SELECT * FROM loan_risk_factors WHERE loan_account_id = loan_id"""

GET_FRAUD_SCORE = """CREATE OR REPLACE TEMPORARY FUNCTION get_fraud_score(txn_id STRING)
RETURNS TABLE (transaction_id STRING, amount DOUBLE, fraud_probability DOUBLE, fraud_flag_predicted BOOLEAN,
               is_fraud BOOLEAN)
RETURN SELECT transaction_id, amount, fraud_probability, fraud_flag_predicted, is_fraud
FROM fraud_predictions WHERE transaction_id = txn_id"""

GET_PORTFOLIO_SUMMARY = """CREATE OR REPLACE TEMPORARY FUNCTION get_portfolio_summary()
RETURNS TABLE (metric STRING, value STRING)
RETURN SELECT * FROM portfolio_summary"""

GET_DQ_SUMMARY = """CREATE OR REPLACE TEMPORARY FUNCTION get_dq_summary()
RETURNS TABLE (violation_type STRING, violation_count BIGINT, pct_of_all_violations DOUBLE)
RETURN SELECT violation_type, violation_count, pct_of_all_violations FROM kpi_dq_violation_summary
ORDER BY violation_count DESC, violation_type"""


def loan_risk_factors(loans: DataFrame, customer_history: DataFrame) -> DataFrame:
    """What speaks for or against each current loan, with its borrower's persona where known."""
    known = enrich_with_current(current_rows(loans), customer_history, "customer_id", "customer_id", ["persona"])
    return known.select("loan_account_id", "loan_type", "persona", "cibil_score_at_decision", "consecutive_missed",
                        "current_dpd", "dpd_category")


def portfolio_summary(default_rates: DataFrame, fraud_rates: DataFrame, npa_rates: DataFrame) -> DataFrame:
    """The portfolio's main rates as rows of (metric, value), the value as text with six decimals."""
    def rows(kpi: DataFrame, metric: Column, rate: str) -> DataFrame:
        return kpi.select(metric.alias("metric"), F.col(rate).cast("decimal(38,6)").cast("string").alias("value"))

    return (rows(default_rates.filter(F.col("loan_type") == "ALL"), F.lit("overall_default_rate"), "default_rate")
            .unionByName(rows(fraud_rates.filter(F.col("fraud_type") == "ALL"), F.lit("overall_fraud_incidence_rate"),
                              "fraud_incidence_rate"))
            .unionByName(rows(npa_rates, F.concat(F.lit("npa_rate_"), "persona"), "npa_rate")))


def register(spark: SparkSession, views: dict[str, DataFrame], statements) -> None:
    """Register the given DataFrames as views, then create the functions that read them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for stmt in statements:
        spark.sql(stmt)


def register_masking(spark: SparkSession) -> None:
    for stmt in MASK_FUNCTIONS:
        spark.sql(stmt)
