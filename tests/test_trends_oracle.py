"""Loan-book trends, credit state at application and SQL masking against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from rupeeline.jobs import lookups, trends
from rupeeline.jobs import trends_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (trends.loan_status_roll_rates, sql.LOAN_STATUS_ROLL_RATES_SQL),
    (trends.vintage_default_curve, sql.VINTAGE_DEFAULT_CURVE_SQL),
    (trends.application_credit_state, sql.APPLICATION_CREDIT_STATE_SQL),
    (lookups.pii_masking_functions, sql.PII_MASKING_FUNCTIONS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, root, odd_root, job, query, which):
    data = root if which == "sf0.01" else odd_root
    assert_same_rows(job(spark, data), duck(data), query)
