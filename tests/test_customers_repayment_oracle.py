"""Customer dimension and versions, and the jobs on the repayment plan, against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from rupeeline.jobs import customers_sql, loans, repayment, repayment_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (loans.dim_customer, customers_sql.DIM_CUSTOMER_SQL),
    (loans.customer_as_of, customers_sql.CUSTOMER_AS_OF_SQL),
    (repayment.installment_reconciliation, repayment_sql.INSTALLMENT_RECONCILIATION_SQL),
    (repayment.amortization_checks, repayment_sql.AMORTIZATION_CHECKS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, root, odd_root, job, query, which):
    data = root if which == "sf0.01" else odd_root
    assert_same_rows(job(spark, data), duck(data), query)


def test_runs_continue_one_history(spark, root):
    """Naming a further run adds to what is stored, and naming the same runs again changes nothing."""
    runs = ["2024-02-01T00:00:00Z", "2024-05-01T00:00:00Z"]
    first = loans.customer_versions(spark, root, runs[:1]).collect()
    both = loans.customer_versions(spark, root, runs)
    assert {r.customer_id for r in first} <= {r.customer_id for r in both.collect()}
    assert sorted(map(str, both.collect())) == sorted(map(str, loans.customer_versions(spark, root, runs).collect()))
    ended = both.where("versions > 1 and valid_from < '2024-03-01'")
    assert ended.count() > 0 and ended.where("valid_to is null").isEmpty()


def test_each_amortization_check_has_a_row_that_fails_it(spark):
    from rupeeline.plans.repayment import amortization_checks
    # (schedule, loan, number, opening, installment, principal, interest, closing)
    rows = [("a1", "A", 1, 100.0, 60.0, 50.0, 10.0, 50.0), ("a2", "A", 2, 50.0, 55.0, 50.0, 5.0, 0.0),
            ("b1", "B", 1, 100.0, 0.0, -10.0, 10.0, 110.0), ("b3", "B", 3, 70.0, 75.0, 70.0, 5.0, 0.0),
            ("c1", "C", 1, 100.0, 61.0, 50.0, 10.0, 40.0), ("c2", "C", 2, 50.0, None, 45.0, 5.0, 5.0)]
    plan = spark.createDataFrame(rows, "schedule_id string, loan_account_id string, installment_number int, opening_principal double, "
                                       "emi_amount double, principal_component double, interest_component double, closing_principal double")
    assert {(r.schedule_id, r.check_name) for r in amortization_checks(plan).collect()} == {
        ("b1", "positive_emi"), ("b1", "gap"), ("c1", "components"), ("c1", "balance"), ("c1", "chain"), ("c2", "payoff")}
