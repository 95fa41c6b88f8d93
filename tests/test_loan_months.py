"""Loan-month features, cohorts, lookups and the customer history on made-up rows with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from rupeeline.jobs import loans as loan_jobs
from rupeeline.plans.fraud import class_balance
from rupeeline.plans.lookups import loan_risk_factors, portfolio_summary

EVENTS = ("repayment_event_id string, loan_account_id string, customer_id string, installment_number int, due_date date, dpd_at_event int, "
          "loan_status_at_event string, consecutive_missed_at_event int, salary_credited_this_month boolean, is_missed boolean, is_partial boolean")
TERMS = ("loan_account_id string, customer_id string, loan_type string, interest_rate double, tenure_months int, emi_amount double, "
         "disbursed_amount double, cibil_score_at_decision int")


def _inputs(spark):
    """Loan A misses its 2nd and 4th payment and pays part of the 3rd; loan B pays four times."""
    status = ["CURRENT", "CURRENT", "30_DPD", "60_DPD", "CURRENT", "CURRENT"]
    rows = [(f"a{i}", "A", "C1", i, date(2024, i, 5), 0, status[i - 1], 0, True, i in (2, 4), i == 3) for i in range(1, 7)]
    rows += [(f"b{i}", "B", "C2", i, date(2024, i, 5), 0, "CURRENT", 0, None, False, False) for i in range(1, 5)]
    bounces = spark.createDataFrame([("A", date(2024, 2, 5), 1), ("A", date(2024, 4, 6), 2), ("Z", date(2024, 1, 1), 9)],
                                    "loan_account_id string, nach_debit_date date, consecutive_bounce_count int")
    terms = spark.createDataFrame([(x, c, "HOME", 9.0, 12, 1.0, 10.0, 700) for x, c in (("A", "C1"), ("B", "C2"))], TERMS)
    people = spark.createDataFrame([("C1", "old", datetime(2024, 1, 1), False), ("C1", "steady", None, True)],
                                   "customer_id string, persona string, valid_to timestamp, is_current boolean")
    return spark.createDataFrame(rows, EVENTS), bounces, terms, people


def test_lookup_tables(spark):
    people = _inputs(spark)[3]
    loans = spark.createDataFrame([("A", "C1", "HOME", 700, 1, 30, "30", True), ("A", "C1", "HOME", 700, 0, 0, "0", False), ("B", None, "AUTO", 650, 0, 0, "0", True)],
                                  "loan_account_id string, customer_id string, loan_type string, cibil_score_at_decision int, "
                                  "consecutive_missed int, current_dpd int, dpd_category string, is_current boolean")
    assert sorted(tuple(r) for r in loan_risk_factors(loans, people).collect()) == [
        ("A", "HOME", "steady", 700, 1, 30, "30"), ("B", "AUTO", None, 650, 0, 0, "0")]
    rates = [spark.createDataFrame(rows, f"{key} string, {rate} double") for rows, key, rate in (
        ([("ALL", 0.125), ("HOME", 0.5)], "loan_type", "default_rate"), ([("ALL", None)], "fraud_type", "fraud_incidence_rate"),
        ([("steady", 0.25)], "persona", "npa_rate"))]
    assert {tuple(r) for r in portfolio_summary(*rates).collect()} == {
        ("overall_default_rate", "0.125000"), ("overall_fraud_incidence_rate", None), ("npa_rate_steady", "0.250000")}


def test_customer_history_goes_on_from_what_is_stored(spark, odd_root):
    before = loan_jobs.customer_history(spark, odd_root)
    assert loan_jobs.customer_history(spark, odd_root).inputFiles() == before.inputFiles()
    runs = (*loan_jobs.SNAPSHOT_RUNS, "2025-06-01T00:00:00Z")
    after = loan_jobs.customer_history(spark, odd_root, runs)
    assert after.inputFiles() != before.inputFiles()
    assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()  # the customers did not change
