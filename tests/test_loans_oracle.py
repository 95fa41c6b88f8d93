"""Loan and customer jobs against independent DuckDB SQL at sf0.01."""

from __future__ import annotations

import pytest

from rupeeline.jobs import loans as jobs
from rupeeline.jobs import loans_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = [
    ("stg_transactions", sql.STG_TRANSACTIONS_SQL),
    ("stg_cdc_loan_status", sql.STG_CDC_LOAN_STATUS_SQL),
    ("stg_cdc_customer_updates", sql.STG_CDC_CUSTOMER_UPDATES_SQL),
    ("dim_loan_account", sql.DIM_LOAN_ACCOUNT_SQL),
    ("loan_status_as_of", sql.LOAN_STATUS_AS_OF_SQL),
    ("loan_status_jumps", sql.LOAN_STATUS_JUMPS_SQL),
    ("dim_credit_card", sql.DIM_CREDIT_CARD_SQL),
    ("dim_loan_home", sql.DIM_LOAN_HOME_SQL),
    ("fct_repayment_events", sql.FCT_REPAYMENT_EVENTS_SQL),
    ("fct_nach_bounces", sql.FCT_NACH_BOUNCES_SQL),
    ("kpi_portfolio_default_rate", sql.KPI_PORTFOLIO_DEFAULT_RATE_SQL),
    ("customer_snapshot", sql.CUSTOMER_SNAPSHOT_SQL),
    ("kpi_npa_by_persona", sql.KPI_NPA_BY_PERSONA_SQL),
    ("monthly_default_rate", sql.MONTHLY_DEFAULT_RATE_SQL),
    ("masked_customers", sql.MASKED_CUSTOMERS_SQL),
    ("cluster_transactions", sql.CLUSTER_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, root, odd_root, name, query, which):
    data = root if which == "sf0.01" else odd_root
    assert_same_rows(getattr(jobs, name)(spark, data), duck(data), query)
