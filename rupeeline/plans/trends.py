"""How the loan book moves: status migration, default curves by vintage, and credit state at application."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rupeeline.functions.columns import DEFAULTED_STATES
from rupeeline.operators.joins import asof_latest
from rupeeline.plans.loans import status_at_month_ends

CREDIT_STATE_COLUMNS = (
    "cibil_score", "is_new_to_credit", "total_active_loans", "total_active_credit_cards", "total_outstanding_amount",
    "total_overdue_amount", "hard_pull_count_last_90d", "months_since_last_default", "max_dpd_last_12m",
    "existing_emi_total", "foir_current",
)


def loan_status_roll_rates(cdc_staged: DataFrame, first_month: str = "2023-01-01", last_month: str = "2024-12-01") -> DataFrame:
    """Loans that moved from each status to each other between consecutive month ends, and their share.

    Unchanged statuses count, NULL is a status of its own, and moves undone within a month do not show.
    """
    by_month = Window.partitionBy("loan_account_id").orderBy("month")
    before = F.lag(F.struct(F.col("loan_status").alias("status"))).over(by_month)
    moves = (status_at_month_ends(cdc_staged, first_month, last_month)
             .withColumn("_before", before).filter(F.col("_before").isNotNull())
             .groupBy("month", F.col("_before.status").alias("from_status"), F.col("loan_status").alias("to_status"))
             .agg(F.count(F.lit(1)).alias("loans")))
    return moves.withColumn("roll_rate", F.col("loans") / F.sum("loans").over(Window.partitionBy("month", "from_status")))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def vintage_default_curve(disbursements: DataFrame, cdc_staged: DataFrame, last_month: str = "2024-12-01") -> DataFrame:
    """Share of each disbursement month's loans that had defaulted by each month on book.

    A loan defaults once, at its first default status; a later recovery does not undo it.
    Loans are counted by vintage and age first, so the curves are built from a small table.
    """
    last = F.to_date(F.lit(last_month))
    loans = (disbursements.groupBy("loan_account_id").agg(F.min("disbursement_date").alias("_first"))
             .select("loan_account_id", F.trunc("_first", "month").alias("vintage")).filter(F.col("vintage") <= last))
    defaults = (cdc_staged.filter(F.col("after_loan_status").isin(*DEFAULTED_STATES))
                .groupBy("loan_account_id").agg(F.to_date(F.min("commit_timestamp")).alias("_default")))
    age = F.when(F.col("_default").isNotNull(),
                 F.greatest(_month_number(F.col("_default")) - _month_number(F.col("vintage")), F.lit(0)))
    ages = (loans.join(defaults, "loan_account_id", "left")
            .groupBy("vintage", age.alias("months_on_book")).agg(F.count(F.lit(1)).alias("_defaults")))
    months = F.sequence(F.lit(0), _month_number(last) - _month_number(F.col("vintage")))
    grid = (ages.groupBy("vintage").agg(F.sum("_defaults").alias("loans"))
            .select("vintage", F.explode(months).alias("months_on_book"), "loans"))
    so_far = Window.partitionBy("vintage").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(ages, ["vintage", "months_on_book"], "left")
            .withColumn("defaulted_loans", F.coalesce(F.sum("_defaults").over(so_far), F.lit(0)))
            .select("vintage", "months_on_book", "loans", "defaulted_loans",
                    (F.col("defaulted_loans") / F.col("loans")).alias("default_rate")))


def application_credit_state(applications: DataFrame, credit_profiles: DataFrame) -> DataFrame:
    """Every application with the customer's latest credit state at or before it, NULL where there is none."""
    state = F.struct(*CREDIT_STATE_COLUMNS, F.col("updated_at").alias("state_since"))
    given = applications.select("application_id", "customer_id", "loan_type", "application_timestamp", "status")
    found = asof_latest(given, credit_profiles.select("customer_id", "updated_at", state.alias("_state")),
                        "customer_id", "application_timestamp", "updated_at", "_state")
    return found.select(*given.columns, "_state.*")
