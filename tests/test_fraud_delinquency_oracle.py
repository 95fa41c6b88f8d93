"""Fraud and delinquency jobs with fixed outputs against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from rupeeline.jobs import fraud, lookups
from rupeeline.jobs import fraud_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (fraud.kpi_fraud_incidence, sql.KPI_FRAUD_INCIDENCE_SQL),
    (fraud.fraud_by_channel_month, sql.FRAUD_BY_CHANNEL_MONTH_SQL),
    (fraud.fraud_class_balance, sql.FRAUD_CLASS_BALANCE_SQL),
    (fraud.channel_value_counts, sql.CHANNEL_VALUE_COUNTS_SQL),
    (fraud.fraud_signal_curve, sql.FRAUD_SIGNAL_CURVE_SQL),
    (fraud.fraud_temporal_split, sql.FRAUD_TEMPORAL_SPLIT_SQL),
    (lookups.get_loan_risk_factors, sql.GET_LOAN_RISK_FACTORS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, root, odd_root, job, query, which):
    data = root if which == "sf0.01" else odd_root
    assert_same_rows(job(spark, data), duck(data), query)
