"""Reference SQL (DuckDB dialect) for the jobs on the repayment plan."""

INSTALLMENT_RECONCILIATION_SQL = """WITH both_sides AS (
  SELECT coalesce(p.schedule_id, e.schedule_id) AS schedule_id, p.schedule_id IS NULL AS unplanned, e.schedule_id IS NULL AS no_event, p, e
  FROM repayment_schedules p FULL JOIN repayment_events e ON p.schedule_id = e.schedule_id),
named AS (
  SELECT schedule_id, CASE WHEN unplanned THEN e.loan_account_id ELSE p.loan_account_id END AS loan_account_id,
         CASE WHEN unplanned THEN e.installment_number ELSE p.installment_number END AS installment_number,
         CASE WHEN unplanned THEN e.due_date ELSE p.due_date END AS due_date, e.repayment_event_id AS repayment_event_id,
         p.emi_amount AS planned_amount, e.amount_due AS amount_due, e.amount_paid AS amount_paid,
         round(p.emi_amount - e.amount_paid, 2) AS shortfall,
         CASE WHEN unplanned THEN 'UNPLANNED' WHEN no_event THEN 'NO_EVENT' WHEN e.is_missed THEN 'MISSED'
              WHEN e.is_partial THEN 'PARTIAL' ELSE 'PAID' END AS outcome
  FROM both_sides)
SELECT * FROM named WHERE due_date < DATE '2025-01-01'"""

AMORTIZATION_CHECKS_SQL = """WITH failed AS (
  SELECT p.*, unnest([
    CASE WHEN emi_amount <= 0 THEN 'positive_emi' END,
    CASE WHEN abs(round(principal_component + interest_component - emi_amount, 2)) > 0.01 THEN 'components' END,
    CASE WHEN abs(round(opening_principal - principal_component - closing_principal, 2)) > 0.01 THEN 'balance' END,
    CASE WHEN EXISTS (FROM repayment_schedules n WHERE n.loan_account_id = p.loan_account_id AND n.installment_number = p.installment_number + 1
                      AND abs(round(p.closing_principal - n.opening_principal, 2)) > 0.01) THEN 'chain' END,
    CASE WHEN NOT EXISTS (FROM repayment_schedules n WHERE n.loan_account_id = p.loan_account_id AND n.installment_number = p.installment_number + 1)
          AND EXISTS (FROM repayment_schedules n WHERE n.loan_account_id = p.loan_account_id AND n.installment_number > p.installment_number) THEN 'gap' END,
    CASE WHEN NOT EXISTS (FROM repayment_schedules n WHERE n.loan_account_id = p.loan_account_id AND n.installment_number > p.installment_number)
          AND abs(round(closing_principal, 2)) > 0.01 THEN 'payoff' END]) AS check_name
  FROM repayment_schedules p)
SELECT schedule_id, loan_account_id, installment_number, check_name FROM failed WHERE check_name IS NOT NULL"""
