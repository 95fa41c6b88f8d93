"""Reference SQL (DuckDB dialect) for the fraud and delinquency jobs with fixed outputs."""

from rupeeline.jobs.loans_sql import _CUSTOMER_HISTORY, _DIM, _LOAN_VERSIONS, _STATIC_TERMS

KPI_FRAUD_INCIDENCE_SQL = """
WITH f AS (SELECT fraud_type, count(*) AS n FROM transactions WHERE is_fraud GROUP BY fraud_type),
     t AS (SELECT count(*) AS total FROM transactions),
     r AS (SELECT fraud_type, n FROM f UNION ALL SELECT 'ALL', coalesce((SELECT sum(n) FROM f), 0))
SELECT fraud_type, CAST(n AS BIGINT) AS fraud_transactions, CAST(total AS BIGINT) AS total_transactions,
       round(n / nullif(total, 0), 6) AS fraud_incidence_rate
FROM r, t ORDER BY fraud_transactions DESC"""

FRAUD_BY_CHANNEL_MONTH_SQL = """
WITH v AS (SELECT date_trunc('month', transaction_date) AS month, channel, count(*) AS total
           FROM transactions GROUP BY ALL)
SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, t.channel, t.fraud_type,
       count(*) AS fraud_transactions, sum(t.amount) AS fraud_amount, any_value(v.total) AS total_transactions
FROM transactions t JOIN v ON date_trunc('month', t.transaction_date) = v.month
  AND t.channel IS NOT DISTINCT FROM v.channel
WHERE t.is_fraud
GROUP BY 1, 2, 3"""

FRAUD_CLASS_BALANCE_SQL = "SELECT is_fraud, count(*) AS rows FROM transactions GROUP BY is_fraud"

CHANNEL_VALUE_COUNTS_SQL = """
SELECT channel AS value, count(*) AS rows, (SELECT min(channel) FROM transactions) AS min_value
FROM transactions GROUP BY channel ORDER BY rows DESC, value ASC NULLS LAST"""

FRAUD_SIGNAL_CURVE_SQL = """
WITH r AS (SELECT amount_vs_30d_avg_ratio AS s, is_fraud AS y FROM transactions
           WHERE is_fraud IS NOT NULL AND amount_vs_30d_avg_ratio IS NOT NULL),
     tot AS (SELECT count(*) FILTER (WHERE y) AS p, count(*) FILTER (WHERE NOT y) AS n FROM r),
     th AS (SELECT DISTINCT s AS threshold FROM r),
     c AS (SELECT th.threshold, count(*) FILTER (WHERE r.y) AS tp, count(*) FILTER (WHERE NOT r.y) AS fp
           FROM th JOIN r ON r.s >= th.threshold GROUP BY th.threshold)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(p, 0) AS recall, fp / nullif(n, 0) AS fpr
FROM c, tot"""

FRAUD_TEMPORAL_SPLIT_SQL = """
WITH d AS (SELECT transaction_date, count(*) AS c FROM transactions WHERE transaction_date IS NOT NULL GROUP BY 1),
     cum AS (SELECT transaction_date, sum(c) OVER (ORDER BY transaction_date) AS cc, sum(c) OVER () AS n FROM d),
     cut AS (SELECT min(transaction_date) AS c FROM cum WHERE cc * 100 >= n * 85)
SELECT transaction_id, transaction_date, is_fraud,
       CASE WHEN transaction_date IS NULL THEN NULL WHEN transaction_date <= cut.c THEN 'train' ELSE 'test' END
         AS split
FROM transactions, cut"""

GET_LOAN_RISK_FACTORS_SQL = f"""
WITH {_LOAN_VERSIONS}, {_STATIC_TERMS}, {_DIM}, {_CUSTOMER_HISTORY}
SELECT ids.loan_account_id, d.loan_type, p.persona, d.cibil_score_at_decision, d.consecutive_missed,
       d.current_dpd, d.dpd_category
FROM (SELECT DISTINCT loan_account_id FROM disbursements) ids
JOIN dim d ON d.loan_account_id = ids.loan_account_id AND d.is_current
LEFT JOIN (SELECT customer_id, persona FROM hist WHERE valid_to IS NULL) p ON d.customer_id = p.customer_id"""
