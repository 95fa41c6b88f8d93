"""Data-quality jobs against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from rupeeline.jobs import quality as jobs
from rupeeline.jobs import quality_sql as sql
from tests.oracle import assert_same_rows, duck

NAMES = ["pan_checksum_failure", "underage_customer", "duplicate_txn_diff_amount", "cibil_out_of_range",
         "missing_required_field", "invalid_ifsc", "utr_collision", "ltv_breach", "future_timestamp",
         "orphan_cdc_customer", "state_jump_violation", "negative_amount", "dq_violations",
         "kpi_dq_violation_summary", "business_rule_checks", "accepted_values_check", "source_freshness",
         "run_data_tests"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, root, odd_root, name, which):
    data = root if which == "sf0.01" else odd_root
    assert_same_rows(getattr(jobs, name)(spark, data), duck(data), getattr(sql, f"{name.upper()}_SQL"))


def test_every_rule_fires(spark, root):
    counts = {r.violation_type: r.violation_count for r in jobs.kpi_dq_violation_summary(spark, root).collect()}
    assert set(counts) >= {"duplicate_txn_diff_amount", "cibil_out_of_range", "invalid_ifsc",
                           "negative_amount", "state_jump_violation"}
