"""The repayment plan against what happened, and whether its figures add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Amounts are kept to the paisa, so one paisa apart may be rounding.
TOLERANCE = 0.01


def installment_reconciliation(plan: DataFrame, events: DataFrame, as_of: Column) -> DataFrame:
    """Planned installments due before ``as_of`` with their payment events, where either may be missing.

    ``outcome`` is UNPLANNED (an event without a plan row), NO_EVENT, MISSED, PARTIAL or PAID.
    ``shortfall`` is what the plan asked for less what was paid.
    """
    planned = plan.select("schedule_id", F.struct("loan_account_id", "installment_number", "due_date", "emi_amount").alias("_plan"))
    billed = events.select("schedule_id", F.struct(
        "repayment_event_id", "loan_account_id", "installment_number", "due_date", "amount_due", "amount_paid", "is_missed", "is_partial").alias("_event"))
    either = lambda name: F.when(F.col("_plan").isNotNull(), F.col(f"_plan.{name}")).otherwise(F.col(f"_event.{name}")).alias(name)
    outcome = (F.when(F.col("_plan").isNull(), "UNPLANNED").when(F.col("_event").isNull(), "NO_EVENT")
               .when(F.col("_event.is_missed"), "MISSED").when(F.col("_event.is_partial"), "PARTIAL").otherwise("PAID"))
    return (planned.join(billed, "schedule_id", "full_outer")
            .select("schedule_id", either("loan_account_id"), either("installment_number"), either("due_date"), "_event.repayment_event_id",
                    F.col("_plan.emi_amount").alias("planned_amount"), "_event.amount_due", "_event.amount_paid",
                    F.round(F.col("_plan.emi_amount") - F.col("_event.amount_paid"), 2).alias("shortfall"), outcome.alias("outcome"))
            .where(F.col("due_date") < as_of))


def _differ(a: Column, b: Column) -> Column:
    return F.abs(F.round(a - b, 2)) > TOLERANCE


def amortization_checks(plan: DataFrame) -> DataFrame:
    """Each planned installment with each check that it fails.

    positive_emi: the installment is above zero. components: principal and interest make up the installment.
    balance: the principal paid is what the balance falls by. chain: the next installment opens with this
    one's closing balance. gap: no installment number is skipped. payoff: the last balance is zero.
    A missing amount fails no check.
    """
    loan = Window.partitionBy("loan_account_id")
    following = loan.orderBy("installment_number").rangeBetween(1, 1)
    closing, number = F.col("closing_principal"), F.col("installment_number")
    rows = plan.withColumns({
        "_last": F.max("installment_number").over(loan), "_following": F.count(F.lit(1)).over(following),
        "_least": F.min("opening_principal").over(following), "_most": F.max("opening_principal").over(following)})
    failed = {
        "positive_emi": F.col("emi_amount") <= 0,
        "components": _differ(F.col("principal_component") + F.col("interest_component"), F.col("emi_amount")),
        "balance": _differ(F.col("opening_principal") - F.col("principal_component"), closing),
        "chain": _differ(closing, F.col("_least")) | _differ(closing, F.col("_most")),
        "gap": (F.col("_following") == 0) & (F.col("_last") > number),
        "payoff": (number == F.col("_last")) & _differ(closing, F.lit(0.0)),
    }
    names = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in failed.items()]))
    return rows.select("schedule_id", "loan_account_id", "installment_number", F.explode(names).alias("check_name"))
