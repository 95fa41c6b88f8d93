"""Reference SQL (DuckDB dialect) for the customer dimension and the versions in force at an instant."""

_LOGGED = ("employment_type", "employer_name", "monthly_income", "city", "kyc_status", "customer_segment")
_CHECKED = "employment_type, monthly_income, employer_name, city, state, pin_code, kyc_status, customer_segment, is_active"

DIM_CUSTOMER_SQL = f"""WITH master AS (
  SELECT DISTINCT ON (customer_id) * FROM customers ORDER BY customer_id, updated_at DESC),
created AS (SELECT customer_id, min(created_at) AS created FROM customers GROUP BY 1),
log AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY __commit_timestamp, __sequence_number, cdc_event_id) AS n
        FROM cdc_customer_updates WHERE customer_id IS NOT NULL),
versions AS (
  SELECT customer_id, {", ".join(f"after_{c} AS {c}" for c in _LOGGED)}, change_reason, triggered_by,
         __commit_timestamp AS valid_from, __sequence_number AS seq, cdc_event_id AS ev FROM log
  UNION ALL
  SELECT m.customer_id, {", ".join(f"CASE WHEN l.n IS NULL THEN m.{c} ELSE l.before_{c} END" for c in _LOGGED)}, NULL, NULL, c.created, NULL, NULL
  FROM master m JOIN created c USING (customer_id) LEFT JOIN log l ON l.customer_id = m.customer_id AND l.n = 1
  WHERE l.n IS NULL OR l.__commit_timestamp > c.created),
ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, seq, ev) AS valid_to FROM versions)
SELECT e.customer_id, m.full_name, m.date_of_birth, m.gender, m.persona, m.customer_since_date, {", ".join(f"e.{c}" for c in _LOGGED)},
       change_reason, triggered_by, valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended e LEFT JOIN master m ON m.customer_id = e.customer_id"""

CUSTOMER_AS_OF_SQL = f"""WITH runs AS (
  SELECT unnest([TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', TIMESTAMPTZ '2024-07-01 00:00:00+00',
                 TIMESTAMPTZ '2024-10-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00']) AS run),
seen AS (
  SELECT DISTINCT ON (run, customer_id) run, customer_id, {_CHECKED} FROM runs JOIN customers ON updated_at < run
  ORDER BY run, customer_id, updated_at DESC),
compared AS (
  SELECT *, row({_CHECKED}) AS now, lag(row({_CHECKED})) OVER (PARTITION BY customer_id ORDER BY run) AS before,
         row_number() OVER (PARTITION BY customer_id ORDER BY run) AS n FROM seen),
versions AS (
  SELECT *, run AS valid_from, lead(run) OVER (PARTITION BY customer_id ORDER BY run) AS valid_to, count(*) OVER (PARTITION BY customer_id) AS versions
  FROM compared WHERE n = 1 OR now IS DISTINCT FROM before)
SELECT customer_id, {_CHECKED}, valid_from, valid_to, versions FROM versions
WHERE valid_from <= TIMESTAMPTZ '2024-06-15 00:00:00+00' AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-06-15 00:00:00+00')"""
