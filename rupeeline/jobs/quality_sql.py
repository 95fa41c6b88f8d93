"""Reference SQL (DuckDB dialect) for the data-quality jobs, over the landing tables."""

from rupeeline.jobs.loans_sql import LOAN_STATUS_JUMPS_SQL

PAN_CHECKSUM_FAILURE_SQL = """
SELECT customer_id AS record_id, 'customers' AS source_table, 'pan_checksum_failure' AS violation_type,
  'customer_id ' || customer_id || ' appears in ' || count(*) || ' customer rows' AS violation_details,
  max(created_at) AS source_created_at
FROM customers GROUP BY customer_id HAVING count(*) > 1"""

UNDERAGE_CUSTOMER_SQL = """
SELECT customer_id AS record_id, 'customers' AS source_table, 'underage_customer' AS violation_type,
  'date_of_birth ' || CAST(date_of_birth AS VARCHAR) || ' is less than 18 years before 2025-01-01'
    AS violation_details,
  created_at AS source_created_at
FROM customers WHERE date_of_birth > CAST(DATE '2025-01-01' - INTERVAL 18 YEAR AS DATE)"""

DUPLICATE_TXN_DIFF_AMOUNT_SQL = """
SELECT transaction_id AS record_id, 'transactions' AS source_table, 'duplicate_txn_diff_amount' AS violation_type,
  'transaction_id ' || transaction_id || ' appears in ' || count(*) || ' rows with '
    || count(DISTINCT amount) || ' distinct amounts' AS violation_details,
  max(created_at) AS source_created_at
FROM transactions GROUP BY transaction_id HAVING count(*) > 1"""

CIBIL_OUT_OF_RANGE_SQL = """
SELECT bureau_pull_id AS record_id, 'bureau_pulls' AS source_table, 'cibil_out_of_range' AS violation_type,
  'cibil_score ' || cibil_score || ' is outside 300 to 900' AS violation_details, created_at AS source_created_at
FROM bureau_pulls WHERE cibil_score < 300 OR cibil_score > 900"""

MISSING_REQUIRED_FIELD_SQL = """
SELECT application_id AS record_id, 'loan_applications' AS source_table, 'missing_required_field' AS violation_type,
  concat_ws(', ', CASE WHEN customer_id IS NULL THEN 'customer_id is null' END,
                  CASE WHEN applied_amount IS NULL THEN 'applied_amount is null' END,
                  CASE WHEN loan_type IS NULL THEN 'loan_type is null' END) AS violation_details,
  created_at AS source_created_at
FROM loan_applications WHERE customer_id IS NULL OR applied_amount IS NULL OR loan_type IS NULL"""

# A valid code followed by one final line feed passes, as with the
# end-of-input anchor of the pattern in the Spark rule.
INVALID_IFSC_SQL = """
SELECT disbursement_id AS record_id, 'disbursements' AS source_table, 'invalid_ifsc' AS violation_type,
  'beneficiary_ifsc ''' || beneficiary_ifsc || ''' does not match the branch code format' AS violation_details,
  created_at AS source_created_at
FROM disbursements
WHERE beneficiary_ifsc IS NOT NULL AND NOT regexp_matches(beneficiary_ifsc, '^[A-Z]{4}0[A-Z0-9]{6}\\n?$')"""

UTR_COLLISION_SQL = """
SELECT min(disbursement_id) AS record_id, 'disbursements' AS source_table, 'utr_collision' AS violation_type,
  'utr_number ' || utr_number || ' is shared by ' || count(*) || ' disbursements' AS violation_details,
  max(created_at) AS source_created_at
FROM disbursements GROUP BY utr_number HAVING count(*) > 1"""

LTV_BREACH_SQL = """
SELECT loan_account_id AS record_id, 'loan_home_detail' AS source_table, 'ltv_breach' AS violation_type,
  'ltv_ratio ' || regexp_replace(CAST(ltv_ratio AS VARCHAR), '\\.0$', '') || ' exceeds 0.90' AS violation_details,
  created_at AS source_created_at
FROM loan_home_detail WHERE ltv_ratio > 0.90"""

FUTURE_TIMESTAMP_SQL = """
SELECT transaction_id AS record_id, 'transactions' AS source_table, 'future_timestamp' AS violation_type,
  'transaction_timestamp ' || regexp_replace(strftime(transaction_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '\\.?0*$', '') || 'Z'
    || ' is after 2025-01-01T00:00:00Z' AS violation_details,
  created_at AS source_created_at
FROM transactions WHERE transaction_timestamp > TIMESTAMPTZ '2025-01-01 00:00:00+00'"""

ORPHAN_CDC_CUSTOMER_SQL = """
SELECT u.cdc_event_id AS record_id, 'cdc_customer_updates' AS source_table, 'orphan_cdc_customer' AS violation_type,
  'customer_id ' || u.customer_id || ' is not a known customer' AS violation_details,
  u.file_batch_timestamp AS source_created_at
FROM cdc_customer_updates u
WHERE u.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = u.customer_id)"""

STATE_JUMP_VIOLATION_SQL = f"""
SELECT cdc_event_id AS record_id, 'cdc_loan_status' AS source_table, 'state_jump_violation' AS violation_type,
  'status moved from ' || coalesce(before_loan_status, 'NULL') || ' to ' || after_loan_status AS violation_details,
  commit_timestamp AS source_created_at
FROM ({LOAN_STATUS_JUMPS_SQL}) j WHERE is_state_jump_violation"""

NEGATIVE_AMOUNT_SQL = """
SELECT transaction_id AS record_id, 'transactions' AS source_table, 'negative_amount' AS violation_type,
  'amount ' || regexp_replace(CAST(amount AS VARCHAR), '\\.0$', '') || ' is zero or negative' AS violation_details,
  created_at AS source_created_at
FROM transactions WHERE amount <= 0"""

_ALL_RULES = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (
        PAN_CHECKSUM_FAILURE_SQL, UNDERAGE_CUSTOMER_SQL, DUPLICATE_TXN_DIFF_AMOUNT_SQL, CIBIL_OUT_OF_RANGE_SQL,
        MISSING_REQUIRED_FIELD_SQL, INVALID_IFSC_SQL, UTR_COLLISION_SQL, LTV_BREACH_SQL, FUTURE_TIMESTAMP_SQL,
        ORPHAN_CDC_CUSTOMER_SQL, STATE_JUMP_VIOLATION_SQL, NEGATIVE_AMOUNT_SQL))

DQ_VIOLATIONS_SQL = f"""
SELECT md5(source_table || '|' || record_id || '|' || violation_type) AS violation_id, record_id, source_table,
  violation_type, violation_details, source_created_at, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS detected_at
FROM ({_ALL_RULES}) r"""

KPI_DQ_VIOLATION_SUMMARY_SQL = f"""
WITH g AS (SELECT violation_type, source_table, count(*) AS n FROM ({DQ_VIOLATIONS_SQL}) GROUP BY ALL)
SELECT violation_type, source_table, CAST(n AS BIGINT) AS violation_count,
  round(n / (SELECT sum(n) FROM g), 4) AS pct_of_all_violations
FROM g ORDER BY violation_count DESC"""

GET_DQ_SUMMARY_SQL = f"""
SELECT violation_type, violation_count, pct_of_all_violations FROM ({KPI_DQ_VIOLATION_SUMMARY_SQL})
ORDER BY violation_count DESC"""

BUSINESS_RULE_CHECKS_SQL = """
SELECT 'amount_sign' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM transactions WHERE amount <= 0
UNION ALL SELECT 'score_range', count(*) FROM bureau_pulls WHERE cibil_score < 300 OR cibil_score > 900
UNION ALL SELECT 'positive_emi', count(*) FROM underwriting_decisions WHERE emi_amount <= 0
UNION ALL SELECT 'disbursed_within_approved', count(*) FROM disbursements d
  JOIN underwriting_decisions u ON d.application_id = u.application_id
  WHERE d.disbursed_amount > u.approved_amount * 1.01
UNION ALL SELECT 'no_future_dates', count(*) FROM transactions
  WHERE transaction_timestamp > TIMESTAMPTZ '2025-01-01 00:00:00+00'
UNION ALL SELECT 'non_negative_dpd', count(*) FROM repayment_events WHERE dpd_at_event < 0"""

ACCEPTED_VALUES_CHECK_SQL = """
SELECT 'loan_applications' AS table_name, 'loan_type' AS column_name, loan_type AS value, count(*) AS rows
  FROM loan_applications WHERE loan_type NOT IN ('PERSONAL','HOME','AUTO','CREDIT_CARD') GROUP BY loan_type
UNION ALL SELECT 'customers', 'persona', persona, count(*) FROM customers
  WHERE persona NOT IN ('PRIME','NEAR_PRIME','SUBPRIME','STRESSED') GROUP BY persona
UNION ALL SELECT 'underwriting_decisions', 'decision', decision, count(*) FROM underwriting_decisions
  WHERE decision NOT IN ('APPROVED','REJECTED') GROUP BY decision
UNION ALL SELECT 'cdc_loan_status', '__change_type', __change_type, count(*) FROM cdc_loan_status
  WHERE __change_type NOT IN ('INSERT','UPDATE') GROUP BY __change_type
UNION ALL SELECT 'cdc_customer_updates', '__change_type', __change_type, count(*) FROM cdc_customer_updates
  WHERE __change_type NOT IN ('INSERT','UPDATE') GROUP BY __change_type"""

_FRESH = ("customers", "loan_applications", "bureau_pulls", "underwriting_decisions", "disbursements",
          "repayment_events", "nach_bounces", "transactions", "loan_home_detail", "credit_card_detail")

SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, max(created_at) AS newest_at, "
     f"(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(max(created_at))) / 3600000000.0 AS age_hours "
     f"FROM {t}" for t in _FRESH]
    + [f"SELECT '{t}', max(file_batch_timestamp), "
       f"(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(max(file_batch_timestamp))) / 3600000000.0 "
       f"FROM {t}" for t in ("cdc_loan_status", "cdc_customer_updates")])


def _test_row(i: int, table: str, column: str, test: str, severity: str, failures_sql: str) -> str:
    return (f"SELECT {i} AS i, '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test, "
            f"CAST(({failures_sql}) AS BIGINT) AS failures, '{severity}' AS severity")


def _nn(t: str, c: str) -> str:
    return f"SELECT count(*) FROM {t} WHERE {c} IS NULL"


def _uniq(t: str, c: str) -> str:
    return f"SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"


def _expr(t: str, pred: str) -> str:
    return f"SELECT count(*) FROM {t} WHERE NOT coalesce({pred}, true)"


_TESTS = [
    ("customers", "customer_id", "not_null", "error", _nn("customers", "customer_id")),
    ("customers", "pan_number", "not_null", "error", _nn("customers", "pan_number")),
    ("customers", "customer_id", "unique", "warn", _uniq("customers", "customer_id")),
    ("customers", "date_of_birth", "expression", "warn",
     _expr("customers", "date_of_birth <= CAST(DATE '2025-01-01' - INTERVAL 18 YEAR AS DATE)")),
    ("loan_applications", "customer_id", "not_null", "warn", _nn("loan_applications", "customer_id")),
    ("loan_applications", "applied_amount", "not_null", "warn", _nn("loan_applications", "applied_amount")),
    ("loan_applications", "loan_type", "not_null", "warn", _nn("loan_applications", "loan_type")),
    ("disbursements", "utr_number", "unique", "warn", _uniq("disbursements", "utr_number")),
    ("disbursements", "beneficiary_ifsc", "expression", "warn",
     _expr("disbursements", "regexp_matches(beneficiary_ifsc, '^[A-Z]{4}0[A-Z0-9]{6}\\n?$')")),
    ("transactions", "transaction_id", "not_null", "error", _nn("transactions", "transaction_id")),
    ("transactions", "amount", "expression", "warn", _expr("transactions", "amount > 0")),
    ("transactions", "transaction_timestamp", "expression", "warn",
     _expr("transactions", "transaction_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00'")),
    ("loan_home_detail", "ltv_ratio", "expression", "warn", _expr("loan_home_detail", "ltv_ratio <= 0.90")),
    ("cdc_customer_updates", "customer_id", "relationship", "warn",
     "SELECT count(*) FROM cdc_customer_updates u WHERE u.customer_id IS NOT NULL AND NOT EXISTS "
     "(SELECT 1 FROM customers c WHERE c.customer_id = u.customer_id)"),
    ("transaction_features", "transaction_id", "not_null", "error", _nn("tf", "transaction_id")),
    ("transaction_features", "velocity_1hr", "expression", "error", _expr("tf", "velocity_1hr >= 1")),
    ("transaction_features", "velocity_24hr", "expression", "error", _expr("tf", "velocity_24hr >= velocity_1hr")),
    ("transaction_features", "amount_vs_30d_avg_ratio", "expression", "warn",
     _expr("tf", "amount_vs_30d_avg_ratio BETWEEN -1000 AND 1000")),
    ("transaction_features", "time_since_last_txn_mins", "expression", "warn",
     _expr("tf", "time_since_last_txn_mins >= 0")),
    ("transaction_features", "transaction_id", "unique", "warn", _uniq("tf", "transaction_id")),
]


def _run_data_tests_sql() -> str:
    from rupeeline.jobs.transactions_sql import TRANSACTION_FEATURES_SQL
    rows = "\nUNION ALL\n".join(_test_row(i, *t) for i, t in enumerate(_TESTS))
    return (f"WITH tf AS ({TRANSACTION_FEATURES_SQL})\n"
            f"SELECT table_name, column_name, test, failures, severity, "
            f"CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM ({rows}) ORDER BY i")


RUN_DATA_TESTS_SQL = _run_data_tests_sql()
