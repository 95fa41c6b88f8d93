"""Reference SQL (DuckDB dialect) for the loan and customer jobs.

Each constant states, in plain set-based SQL over the landing tables
registered as views under their own names, what one job returns.  They are
written independently of the Spark plans (self-joins and range joins instead
of windows where that is the naive form) and serve as the tests' oracle.
"""

# Distinct change events and their versions; the next event of the loan
# closes a version.
_LOAN_VERSIONS = """
ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cdc_event_id ORDER BY __commit_timestamp) AS rn
    FROM cdc_loan_status) WHERE rn = 1
),
ver AS (
  SELECT *,
    lead(__commit_timestamp) OVER w AS valid_to,
    lead(cdc_event_id) OVER w IS NULL AS is_current
  FROM ev
  WINDOW w AS (PARTITION BY loan_account_id ORDER BY __commit_timestamp, __sequence_number, cdc_event_id)
)"""

_STATIC_TERMS = """
st AS (
  SELECT d.loan_account_id, a.loan_type, a.product_code, d.disbursement_date, d.emi_start_date,
         d.loan_maturity_date AS maturity_date, u.interest_rate_annual AS interest_rate,
         u.approved_tenure_months AS tenure_months, u.emi_amount, d.disbursed_amount,
         d.nach_registration_status, u.cibil_score_at_decision
  FROM disbursements d
  LEFT JOIN loan_applications a ON d.application_id = a.application_id
  LEFT JOIN underwriting_decisions u ON d.application_id = u.application_id
)"""

_DPD_BAND = """CASE WHEN {d} = 0 THEN 'STANDARD' WHEN {d} <= 90 THEN 'SPECIAL_MENTION'
  WHEN {d} <= 180 THEN 'SUB_STANDARD' WHEN {d} <= 270 THEN 'DOUBTFUL_1'
  WHEN {d} <= 360 THEN 'DOUBTFUL_2' ELSE 'LOSS' END"""

_DIM = f"""
dim AS (
  SELECT md5(ver.loan_account_id || '-' || CAST(epoch_us(ver.__commit_timestamp) AS VARCHAR) || '-'
             || CAST(ver.__sequence_number AS VARCHAR)) AS loan_account_sk,
    ver.loan_account_id, ver.customer_id, st.loan_type, st.product_code, st.disbursement_date,
    st.emi_start_date, st.maturity_date, st.interest_rate, st.tenure_months, st.emi_amount,
    st.disbursed_amount, st.nach_registration_status, ver.after_loan_status AS loan_status,
    ver.after_current_dpd AS current_dpd, ver.after_outstanding_total AS outstanding_total,
    ver.after_consecutive_missed AS consecutive_missed,
    {_DPD_BAND.format(d='ver.after_current_dpd')} AS dpd_category,
    ver.change_reason, ver.triggered_by, ver.__commit_timestamp AS valid_from, ver.valid_to,
    ver.is_current, st.cibil_score_at_decision
  FROM ver LEFT JOIN st ON ver.loan_account_id = st.loan_account_id
)"""

DIM_LOAN_ACCOUNT_SQL = f"WITH {_LOAN_VERSIONS}, {_STATIC_TERMS}, {_DIM} SELECT * FROM dim"

LOAN_STATUS_AS_OF_SQL = f"""WITH {_LOAN_VERSIONS}
SELECT loan_account_id, after_loan_status AS loan_status, after_current_dpd AS current_dpd,
       after_outstanding_total AS outstanding_total, after_consecutive_missed AS consecutive_missed,
       __commit_timestamp AS valid_from, valid_to
FROM ver
WHERE __commit_timestamp <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-06-30 23:59:59+00')"""

# Allowed (before, after) status pairs as a literal table.
_ALLOWED_PAIRS = """
allowed(b, a) AS (VALUES
  ('ACTIVE','ACTIVE'), ('ACTIVE','CURRENT'),
  ('CURRENT','CURRENT'), ('CURRENT','30_DPD'),
  ('30_DPD','CURRENT'), ('30_DPD','30_DPD'), ('30_DPD','60_DPD'),
  ('60_DPD','CURRENT'), ('60_DPD','30_DPD'), ('60_DPD','60_DPD'), ('60_DPD','90_DPD'),
  ('90_DPD','CURRENT'), ('90_DPD','60_DPD'), ('90_DPD','90_DPD'), ('90_DPD','DEFAULT'), ('90_DPD','NPA'),
  ('DEFAULT','DEFAULT'), ('DEFAULT','SETTLED'), ('DEFAULT','WRITTEN_OFF'), ('DEFAULT','NPA'),
  ('NPA','NPA'), ('NPA','SETTLED'), ('NPA','WRITTEN_OFF'),
  ('SETTLED','SETTLED'), ('WRITTEN_OFF','WRITTEN_OFF'), ('CLOSED','CLOSED'))"""

LOAN_STATUS_JUMPS_SQL = f"""WITH {_ALLOWED_PAIRS}
SELECT c.cdc_event_id, c.loan_account_id, c.customer_id, c.before_loan_status, c.after_loan_status,
       c.__commit_timestamp AS commit_timestamp, c.__sequence_number AS sequence_number,
       c.change_reason, c.triggered_by, c.file_batch_timestamp,
       CASE WHEN c.before_loan_status IS NULL THEN false
            WHEN EXISTS (SELECT 1 FROM allowed p WHERE p.b = c.before_loan_status AND p.a = c.after_loan_status)
            THEN false ELSE true END AS is_state_jump_violation
FROM cdc_loan_status c"""

DIM_CREDIT_CARD_SQL = f"""WITH {_LOAN_VERSIONS}, {_STATIC_TERMS}, {_DIM}
SELECT c.card_account_id AS loan_account_id, c.customer_id, d.loan_status, d.current_dpd, d.dpd_category,
  c.card_type, c.card_network, c.card_status, c.credit_limit, c.available_credit, c.current_outstanding,
  c.statement_day, c.payment_due_day, c.last_statement_balance, c.min_amount_due, c.total_amount_due,
  c.payment_behavior, c.utilization_ratio, c.is_overlimit, c.overlimit_count_lifetime, c.revolving_balance,
  c.revolving_apr, c.card_issue_date, c.card_expiry_date,
  round(c.revolving_balance * (c.revolving_apr / 12), 2) AS monthly_interest_charge
FROM credit_card_detail c LEFT JOIN (SELECT * FROM dim WHERE is_current) d ON c.card_account_id = d.loan_account_id"""

DIM_LOAN_HOME_SQL = f"""WITH {_LOAN_VERSIONS}, {_STATIC_TERMS}, {_DIM}
SELECT h.loan_account_id, d.customer_id, d.loan_status, d.current_dpd, d.dpd_category, d.outstanding_total,
  d.interest_rate AS current_effective_rate_dim, d.tenure_months, d.emi_amount, d.disbursement_date,
  d.maturity_date, h.property_type, h.property_city, h.property_state, h.property_value, h.ltv_ratio,
  h.is_rera_approved, h.co_applicant_relation, h.co_applicant_income, h.base_rate_type, h.spread_over_base,
  h.current_effective_rate, h.rate_reset_date,
  round(d.outstanding_total / nullif(h.property_value, 0), 4) AS current_ltv_recomputed
FROM loan_home_detail h LEFT JOIN (SELECT * FROM dim WHERE is_current) d ON h.loan_account_id = d.loan_account_id"""

FCT_REPAYMENT_EVENTS_SQL = f"""WITH {_LOAN_VERSIONS}, {_STATIC_TERMS}, {_DIM}
SELECT e.repayment_event_id, e.loan_account_id, d.loan_type, e.schedule_id, e.customer_id, e.installment_number,
  e.due_date, e.amount_due, e.payment_date, e.amount_paid, e.shortfall, e.is_partial, e.is_missed, e.is_on_time,
  e.within_grace_period, e.days_late, e.payment_mode, e.payment_reference, e.nach_presented,
  e.nach_return_reason, e.grace_period_used, e.penalty_charged, e.penal_interest_rate, e.dpd_at_event,
  e.loan_status_at_event, e.consecutive_missed_at_event, e.salary_credited_this_month
FROM repayment_events e LEFT JOIN (SELECT * FROM dim WHERE is_current) d ON e.loan_account_id = d.loan_account_id"""

FCT_NACH_BOUNCES_SQL = f"""WITH {_LOAN_VERSIONS}, {_STATIC_TERMS}, {_DIM}
SELECT b.bounce_id, b.loan_account_id, d.loan_type, b.repayment_event_id, b.customer_id, b.nach_debit_date,
  b.nach_debit_timestamp, b.amount_attempted, b.return_date, b.return_reason, b.return_code,
  b.bank_charges_applied, b.gst_on_charges, b.retry_attempted, b.retry_outcome, b.consecutive_bounce_count,
  b.is_first_bounce, b.account_balance_at_debit, b.shortfall_at_bounce, b.is_severe_bounce
FROM nach_bounces b LEFT JOIN (SELECT * FROM dim WHERE is_current) d ON b.loan_account_id = d.loan_account_id"""

KPI_PORTFOLIO_DEFAULT_RATE_SQL = f"""WITH {_LOAN_VERSIONS}, {_STATIC_TERMS}, {_DIM},
cur AS (SELECT * FROM dim WHERE is_current AND loan_type IS NOT NULL),
per AS (
  SELECT loan_type, count(*) AS total_loans,
         sum(CASE WHEN loan_status IN ('DEFAULT','NPA','WRITTEN_OFF') THEN 1 ELSE 0 END) AS defaulted_loans
  FROM cur GROUP BY loan_type
  UNION ALL
  SELECT 'ALL', count(*), sum(CASE WHEN loan_status IN ('DEFAULT','NPA','WRITTEN_OFF') THEN 1 ELSE 0 END) FROM cur)
SELECT loan_type, CAST(total_loans AS BIGINT) AS total_loans, CAST(defaulted_loans AS BIGINT) AS defaulted_loans,
       round(defaulted_loans / nullif(total_loans, 0), 4) AS default_rate
FROM per ORDER BY loan_type"""

# Two snapshot runs merged with the check strategy.
_CUSTOMER_HISTORY = """
r1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
    FROM customers WHERE updated_at < TIMESTAMPTZ '2024-01-01 00:00:00+00') WHERE rn = 1),
r2 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
    FROM customers) WHERE rn = 1),
chg AS (
  SELECT o.customer_id FROM r1 o JOIN r2 n ON o.customer_id = n.customer_id
  WHERE o.employment_type IS DISTINCT FROM n.employment_type OR o.monthly_income IS DISTINCT FROM n.monthly_income
     OR o.employer_name IS DISTINCT FROM n.employer_name OR o.city IS DISTINCT FROM n.city
     OR o.state IS DISTINCT FROM n.state OR o.pin_code IS DISTINCT FROM n.pin_code
     OR o.kyc_status IS DISTINCT FROM n.kyc_status OR o.customer_segment IS DISTINCT FROM n.customer_segment
     OR o.is_active IS DISTINCT FROM n.is_active),
hist AS (
  SELECT r1.*, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS valid_from,
         CASE WHEN r1.customer_id IN (SELECT customer_id FROM chg) THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS valid_to
  FROM r1
  UNION ALL
  SELECT r2.*, TIMESTAMPTZ '2025-01-01 00:00:00+00', CAST(NULL AS TIMESTAMPTZ) FROM r2
  WHERE r2.customer_id IN (SELECT customer_id FROM chg) OR r2.customer_id NOT IN (SELECT customer_id FROM r1))"""

CUSTOMER_SNAPSHOT_SQL = f"""WITH {_CUSTOMER_HISTORY}
SELECT *, valid_to IS NULL AS is_current FROM hist"""

KPI_NPA_BY_PERSONA_SQL = f"""WITH {_LOAN_VERSIONS}, {_STATIC_TERMS}, {_DIM}, {_CUSTOMER_HISTORY},
g AS (
  SELECT p.persona, count(*) AS total_loans,
         sum(CASE WHEN d.loan_status = 'NPA' THEN 1 ELSE 0 END) AS npa_loans,
         sum(CASE WHEN d.dpd_category IN ('DOUBTFUL_1','DOUBTFUL_2','LOSS') THEN 1 ELSE 0 END) AS sev
  FROM dim d JOIN (SELECT * FROM hist WHERE valid_to IS NULL) p ON d.customer_id = p.customer_id
  WHERE d.is_current GROUP BY p.persona)
SELECT persona, CAST(total_loans AS BIGINT) AS total_loans, CAST(npa_loans AS BIGINT) AS npa_loans,
       round(npa_loans / total_loans, 4) AS npa_rate, CAST(sev AS BIGINT) AS severely_delinquent_loans
FROM g ORDER BY npa_rate DESC"""

MONTHLY_DEFAULT_RATE_SQL = f"""WITH {_LOAN_VERSIONS},
months AS (
  SELECT CAST(range AS DATE) AS month,
         epoch_us(CAST(range + INTERVAL 1 MONTH AS TIMESTAMP)) - 1 AS me
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)),
types AS (
  SELECT d.loan_account_id, a.loan_type FROM disbursements d
  LEFT JOIN loan_applications a ON d.application_id = a.application_id),
inforce AS (
  SELECT m.month, v.loan_account_id, v.after_loan_status AS loan_status
  FROM months m JOIN ver v
    ON epoch_us(v.__commit_timestamp) <= m.me AND (v.valid_to IS NULL OR epoch_us(v.valid_to) > m.me)),
typed AS (
  SELECT i.month, t.loan_type, i.loan_status FROM inforce i JOIN types t ON i.loan_account_id = t.loan_account_id
  WHERE t.loan_type IS NOT NULL),
per AS (
  SELECT month, loan_type, count(*) AS total_loans,
         sum(CASE WHEN loan_status IN ('DEFAULT','NPA','WRITTEN_OFF') THEN 1 ELSE 0 END) AS defaulted_loans
  FROM typed GROUP BY month, loan_type
  UNION ALL
  SELECT month, 'ALL', count(*), sum(CASE WHEN loan_status IN ('DEFAULT','NPA','WRITTEN_OFF') THEN 1 ELSE 0 END)
  FROM typed GROUP BY month)
SELECT month, loan_type, CAST(total_loans AS BIGINT) AS total_loans, CAST(defaulted_loans AS BIGINT) AS defaulted_loans,
       round(defaulted_loans / total_loans, 4) AS default_rate
FROM per ORDER BY month, loan_type"""

MASKED_CUSTOMERS_SQL = """SELECT * REPLACE (
  CASE WHEN pan_number IS NULL THEN NULL ELSE 'XXXXXX' || substring(pan_number, 7, 4) END AS pan_number,
  'XXXX' AS aadhaar_last4)
FROM customers"""

CLUSTER_TRANSACTIONS_SQL = "SELECT * FROM transactions"

STG_TRANSACTIONS_SQL = """SELECT * RENAME (
  velocity_1hr AS velocity_1hr_source, velocity_24hr AS velocity_24hr_source,
  amount_vs_30d_avg_ratio AS amount_vs_30d_avg_ratio_source,
  time_since_last_txn_mins AS time_since_last_txn_mins_source, is_new_device AS is_new_device_source,
  is_new_merchant_category AS is_new_merchant_category_source,
  is_night_transaction AS is_night_transaction_source)
FROM transactions"""

STG_CDC_LOAN_STATUS_SQL = """SELECT * RENAME (__change_type AS change_type, __source_table AS source_table,
  __commit_timestamp AS commit_timestamp, __sequence_number AS sequence_number) FROM cdc_loan_status"""

STG_CDC_CUSTOMER_UPDATES_SQL = """SELECT * RENAME (__change_type AS change_type, __source_table AS source_table,
  __commit_timestamp AS commit_timestamp, __sequence_number AS sequence_number) FROM cdc_customer_updates"""
