"""Reference SQL (DuckDB dialect) for the loan-book trends, the credit state at application and the masking functions."""

from rupeeline.jobs.loans_sql import _CUSTOMER_HISTORY, _LOAN_VERSIONS

LOAN_STATUS_ROLL_RATES_SQL = f"""WITH {_LOAN_VERSIONS},
ends AS (
  SELECT CAST(range AS DATE) AS month, epoch_us(CAST(range + INTERVAL 1 MONTH AS TIMESTAMP)) - 1 AS me
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)),
held AS (
  SELECT e.month, v.loan_account_id AS loan, v.after_loan_status AS status FROM ends e JOIN ver v
    ON epoch_us(v.__commit_timestamp) <= e.me AND (v.valid_to IS NULL OR epoch_us(v.valid_to) > e.me)),
moves AS (
  SELECT b.month, a.status AS from_status, b.status AS to_status, count(*) AS loans
  FROM held a JOIN held b ON a.loan IS NOT DISTINCT FROM b.loan AND b.month = a.month + INTERVAL 1 MONTH
  GROUP BY ALL)
SELECT *, loans / sum(loans) OVER (PARTITION BY month, from_status) AS roll_rate FROM moves"""

VINTAGE_DEFAULT_CURVE_SQL = """WITH loans AS (
  SELECT loan_account_id AS loan, date_trunc('month', min(disbursement_date)) AS vintage FROM disbursements GROUP BY 1),
bad AS (
  SELECT loan_account_id AS loan, date_trunc('month', min(__commit_timestamp AT TIME ZONE 'UTC')) AS month
  FROM cdc_loan_status WHERE after_loan_status IN ('DEFAULT', 'NPA', 'WRITTEN_OFF') GROUP BY 1),
ages AS (SELECT CAST(range AS INTEGER) AS age FROM range(0, 1200))
SELECT CAST(vintage AS DATE) AS vintage, age AS months_on_book, count(*) AS loans,
       count(*) FILTER (month <= vintage + to_months(age)) AS defaulted_loans,
       count(*) FILTER (month <= vintage + to_months(age)) / count(*) AS default_rate
FROM loans LEFT JOIN bad USING (loan) JOIN ages ON vintage + to_months(age) <= DATE '2024-12-01'
GROUP BY vintage, age"""

APPLICATION_CREDIT_STATE_SQL = """WITH states AS (
  SELECT DISTINCT ON (customer_id, updated_at) * FROM credit_profiles)
SELECT a.application_id, a.customer_id, a.loan_type, a.application_timestamp, a.status,
       c.cibil_score, c.is_new_to_credit, c.total_active_loans, c.total_active_credit_cards, c.total_outstanding_amount,
       c.total_overdue_amount, c.hard_pull_count_last_90d, c.months_since_last_default, c.max_dpd_last_12m,
       c.existing_emi_total, c.foir_current, c.updated_at AS state_since
FROM loan_applications a LEFT JOIN states c ON c.customer_id = a.customer_id AND c.updated_at = (
  SELECT max(updated_at) FROM credit_profiles p
  WHERE p.customer_id = a.customer_id AND p.updated_at <= a.application_timestamp)"""

PII_MASKING_FUNCTIONS_SQL = f"""WITH {_CUSTOMER_HISTORY}
SELECT customer_id, valid_from, 'XXXXXX' || substring(pan_number, 7, 4) AS pan_masked, 'XXXX' AS aadhaar_masked,
       pan_number AS pan_clear, aadhaar_last4 AS aadhaar_clear
FROM hist"""
