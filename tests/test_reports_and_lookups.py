"""Small reports, dimensions, samples and lookups on made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rupeeline.jobs import lookups
from rupeeline.operators.ranking import date_cut_approx, date_cut_exact
from rupeeline.operators.sampling import undersample
from rupeeline.plans import fraud as fraud_plans
from rupeeline.plans import loans as loan_plans

RISKS = [("L1", 0.25, "CURRENT", 0), ("L2", 0.75, "30_DPD", 12), ("L3", 0.5, "CURRENT", 3), ("L4", 0.75, "30_DPD", 29), ("L5", 0.9, None, None)]
FRAUDS = [("T1", 10.0, 0.25, False, False), ("T2", 20.0, 0.75, True, None), ("T3", 30.0, 0.75, True, True), ("T3", 31.0, 0.5, True, False)]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_date_that_most_rows_lie_before(spark):
    """Of 20 dated rows, 17 are 85 %; equal dates stay together and rows without a date don't count."""
    day = date(2024, 1, 1)
    days = [day + timedelta(i) for i in range(16)] + [day + timedelta(20)] * 2 + [day + timedelta(30)] * 2 + [None] * 5
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert date_cut_exact(df, "d").first()[0] == date(2024, 1, 21)
    assert tuple(date_cut_approx(df, "d").first()) == (date(2024, 1, 21), 20)
    assert date_cut_exact(df.limit(0), "d").first()[0] is None


def test_undersampling_keeps_positives_and_a_share_of_the_rest(spark):
    rows = spark.range(5000).selectExpr("id", "if(id < 4000, 'train', if(id < 4990, 'test', null)) part", "if(id = 17, null, id % 400 = 0) y")
    sample = undersample(rows, "y", "part", {"train": ("ratio", 50), "test": ("cap", 5000)}, 1, ["id"])
    got = {(r.part, r.y): r["count"] for r in sample.groupBy("part", "y").count().collect()}
    assert got[("train", True)] == 10 and got[("test", True)] == 3 and got[("test", False)] == 987 and len(got) == 4
    assert 420 < got[("train", False)] < 580  # 50 for each of the ten positives, give or take
    again = undersample(rows.repartition(7), "y", "part", {"train": ("ratio", 50), "test": ("cap", 5000)}, 1, ["id"])
    assert again.exceptAll(sample).isEmpty() and sample.exceptAll(again).isEmpty()


def test_undersampling_of_many_rows_uses_more_tasks(spark):
    rows = spark.range(3000).selectExpr("id % 2900 id", "cast(id % 2900 as double) amount", "'train' part", "id % 290 = 0 y")
    few, many = [undersample(rows, "y", "part", {"train": ("ratio", 50)}, 1, ["id", "amount"], expected) for expected in (0, 1_000_000)]
    assert many.rdd.getNumPartitions() == 20
    assert many.exceptAll(few).isEmpty() and few.exceptAll(many).isEmpty()


def test_model_inputs(spark):
    numbers = ", ".join(f"{c} double" for c in fraud_plans.FRAUD_NUMERIC)
    flags = ", ".join(f"{c} boolean" for c in fraud_plans.FRAUD_BOOLEAN)
    df = spark.createDataFrame([("T", True, *[1.0] * 5, None, True, None, False), ("U", None, *[None] * 6, *[None] * 3)],
                               f"transaction_id string, is_fraud boolean, {numbers}, {flags}")
    got = _rows(fraud_plans.model_inputs(df))
    assert got == [("T", 1, *[1.0] * 5, None, True, False, False), ("U", None, *[None] * 6, False, False, False)]


LOANS = [("L1", "C1", "CURRENT", 5, "STANDARD", 100.0, True), ("L1", "C1", "ACTIVE", 0, "STANDARD", 900.0, False), ("L2", "C2", "NPA", 95, "SUB_STANDARD", 50.0, True)]


def _loans(spark):
    terms = {"interest_rate": "double", "tenure_months": "int", "emi_amount": "double", "disbursement_date": "date", "maturity_date": "date"}
    made = spark.createDataFrame(LOANS, "loan_account_id string, customer_id string, loan_status string, current_dpd int, dpd_category string, "
                                        "outstanding_total double, is_current boolean")
    return made.withColumns({name: F.lit(None).cast(kind) for name, kind in terms.items()})


def _details(spark, rows, table):
    """Staged detail rows of which only the named columns are filled."""
    from rupeeline.plans.schemas import staged_schema
    made = spark.createDataFrame(rows)
    return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in staged_schema(table)])


def test_personal_loans_keep_their_terms_beside_the_current_state(spark):
    details = _details(spark, [{"loan_account_id": i, "purpose": p} for i, p in (("L1", " Wedding"), ("L9", "TRAVEL"))], "loan_personal_detail")
    got = loan_plans.dim_loan_personal(details, _loans(spark)).select("loan_account_id", "customer_id", "loan_status", "outstanding_total", "purpose")
    assert sorted(_rows(got)) == [("L1", "C1", "CURRENT", 100.0, " Wedding"), ("L9", None, None, None, "TRAVEL")]


def test_negative_equity_of_auto_loans(spark):
    details = _details(spark, [{"loan_account_id": i, "current_market_value": v} for i, v in (("L1", 100.0), ("L2", 0.0), ("L2", None), ("L9", 1.0))], "loan_auto_detail")
    got = loan_plans.dim_loan_auto(details, _loans(spark)).select("loan_account_id", "current_market_value", "is_negative_equity")
    assert sorted(_rows(got), key=str) == [("L1", 100.0, False), ("L2", 0.0, True), ("L2", None, None), ("L9", 1.0, None)]
