"""Loan history, product dimensions, servicing facts and portfolio KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rupeeline.functions.columns import (
    DEFAULTED_STATES, SEVERE_DPD_BANDS, current_ltv, dpd_category, is_negative_equity,
    monthly_interest_charge, ratio, surrogate_key,
)
from rupeeline.operators.history import as_of, current_rows, scd2_from_cdc
from rupeeline.operators.joins import enrich_with_current

# Allowed loan status transitions: before-state -> permitted after-states.
# Any other move, including every move to CLOSED, is a jump.
ALLOWED_TRANSITIONS = {
    "ACTIVE": ("ACTIVE", "CURRENT"),
    "CURRENT": ("CURRENT", "30_DPD"),
    "30_DPD": ("CURRENT", "30_DPD", "60_DPD"),
    "60_DPD": ("CURRENT", "30_DPD", "60_DPD", "90_DPD"),
    "90_DPD": ("CURRENT", "60_DPD", "90_DPD", "DEFAULT", "NPA"),
    "DEFAULT": ("DEFAULT", "SETTLED", "WRITTEN_OFF", "NPA"),
    "NPA": ("NPA", "SETTLED", "WRITTEN_OFF"),
    "SETTLED": ("SETTLED",),
    "WRITTEN_OFF": ("WRITTEN_OFF",),
    "CLOSED": ("CLOSED",),
}

DIM_LOAN_ACCOUNT_COLUMNS = (
    "loan_account_sk", "loan_account_id", "customer_id", "loan_type", "product_code", "disbursement_date",
    "emi_start_date", "maturity_date", "interest_rate", "tenure_months", "emi_amount", "disbursed_amount",
    "nach_registration_status", "loan_status", "current_dpd", "outstanding_total", "consecutive_missed",
    "dpd_category", "change_reason", "triggered_by", "valid_from", "valid_to", "is_current",
    "cibil_score_at_decision",
)


def loan_static_attributes(disbursements: DataFrame, applications: DataFrame, decisions: DataFrame) -> DataFrame:
    """Origination terms per loan: two left joins on ``application_id``.

    Several applications or decisions for one application id fan out; the
    decision outcome is not filtered.
    """
    d = disbursements.select(
        "loan_account_id", "application_id", "disbursement_date", "emi_start_date",
        F.col("loan_maturity_date").alias("maturity_date"), "disbursed_amount", "nach_registration_status")
    a = applications.select(F.col("application_id").alias("_app"), "loan_type", "product_code")
    u = decisions.select(F.col("application_id").alias("_dec"),
                         F.col("interest_rate_annual").alias("interest_rate"),
                         F.col("approved_tenure_months").alias("tenure_months"),
                         "emi_amount", "cibil_score_at_decision")
    return (d.join(a, d["application_id"] == a["_app"], "left")
            .join(u, d["application_id"] == u["_dec"], "left")
            .drop("_app", "_dec", "application_id"))


def loan_versions(cdc_staged: DataFrame) -> DataFrame:
    """Type-2 versions of loan state from the status change log (after images)."""
    hist = scd2_from_cdc(cdc_staged)
    return hist.select(
        "loan_account_id", "customer_id",
        F.col("after_loan_status").alias("loan_status"),
        F.col("after_current_dpd").alias("current_dpd"),
        F.col("after_outstanding_total").alias("outstanding_total"),
        F.col("after_consecutive_missed").alias("consecutive_missed"),
        "change_reason", "triggered_by", "valid_from", "valid_to", "is_current", "sequence_number")


def dim_loan_account(cdc_staged: DataFrame, disbursements: DataFrame, applications: DataFrame,
                     decisions: DataFrame) -> DataFrame:
    """One row per loan change joined to static terms, with DPD band and version key.

    Loans without change events are absent.  The version key hashes the loan,
    ``valid_from`` and the sequence number so equal commit times stay distinct.
    """
    versions = loan_versions(cdc_staged)
    static = loan_static_attributes(disbursements, applications, decisions)
    s = static.withColumnRenamed("loan_account_id", "_sk")
    joined = versions.join(s, versions["loan_account_id"] == s["_sk"], "left").drop("_sk")
    return joined.select(
        surrogate_key("loan_account_id", F.unix_micros("valid_from"), "sequence_number").alias("loan_account_sk"),
        "loan_account_id", "customer_id", "loan_type", "product_code", "disbursement_date", "emi_start_date",
        "maturity_date", "interest_rate", "tenure_months", "emi_amount", "disbursed_amount",
        "nach_registration_status", "loan_status", "current_dpd", "outstanding_total", "consecutive_missed",
        dpd_category("current_dpd").alias("dpd_category"), "change_reason", "triggered_by",
        "valid_from", "valid_to", "is_current", "cibil_score_at_decision")


def loan_status_as_of(cdc_staged: DataFrame, ts: Column) -> DataFrame:
    """Each loan's version in force at instant ``ts``."""
    v = as_of(loan_versions(cdc_staged), ts)
    return v.select("loan_account_id", "loan_status", "current_dpd", "outstanding_total",
                    "consecutive_missed", "valid_from", "valid_to")


def loan_status_jumps(cdc_staged: DataFrame) -> DataFrame:
    """Every change-log row with ``is_state_jump_violation``."""
    from rupeeline.operators.history import flag_state_jumps
    return cdc_staged.select(
        "cdc_event_id", "loan_account_id", "customer_id", "before_loan_status", "after_loan_status",
        "commit_timestamp", "sequence_number", "change_reason", "triggered_by", "file_batch_timestamp",
        flag_state_jumps(cdc_staged, ALLOWED_TRANSITIONS).alias("is_state_jump_violation"))


# ---------------------------------------------------------------- dimensions

def dim_credit_card(cards: DataFrame, loans: DataFrame) -> DataFrame:
    """Card terms with the loan's current status, DPD band and monthly interest."""
    e = enrich_with_current(cards, loans, "card_account_id", "loan_account_id",
                            ["loan_status", "current_dpd", "dpd_category"])
    return e.select(
        F.col("card_account_id").alias("loan_account_id"), "customer_id", "loan_status", "current_dpd",
        "dpd_category", "card_type", "card_network", "card_status", "credit_limit", "available_credit",
        "current_outstanding", "statement_day", "payment_due_day", "last_statement_balance", "min_amount_due",
        "total_amount_due", "payment_behavior", "utilization_ratio", "is_overlimit", "overlimit_count_lifetime",
        "revolving_balance", "revolving_apr", "card_issue_date", "card_expiry_date",
        monthly_interest_charge("revolving_balance", "revolving_apr").alias("monthly_interest_charge"))


_LOAN_STATE = ["customer_id", "loan_status", "current_dpd", "dpd_category", "outstanding_total",
               "interest_rate", "tenure_months", "emi_amount", "disbursement_date", "maturity_date"]


def dim_loan_home(detail: DataFrame, loans: DataFrame) -> DataFrame:
    """Property and rate terms with current loan state and a recomputed LTV."""
    e = enrich_with_current(detail.drop("customer_id") if "customer_id" in detail.columns else detail,
                            loans, "loan_account_id", "loan_account_id", _LOAN_STATE)
    return e.select(
        "loan_account_id", "customer_id", "loan_status", "current_dpd", "dpd_category", "outstanding_total",
        F.col("interest_rate").alias("current_effective_rate_dim"), "tenure_months", "emi_amount",
        "disbursement_date", "maturity_date", "property_type", "property_city", "property_state",
        "property_value", "ltv_ratio", "is_rera_approved", "co_applicant_relation", "co_applicant_income",
        "base_rate_type", "spread_over_base", "current_effective_rate", "rate_reset_date",
        current_ltv("outstanding_total", "property_value").alias("current_ltv_recomputed"))


def dim_loan_personal(detail: DataFrame, loans: DataFrame) -> DataFrame:
    """Purpose, insurance and prepayment terms with current loan state."""
    e = enrich_with_current(detail, loans, "loan_account_id", "loan_account_id", _LOAN_STATE)
    return e.select(
        "loan_account_id", "customer_id", "loan_status", "current_dpd", "dpd_category", "outstanding_total",
        "interest_rate", "tenure_months", "emi_amount", "disbursement_date", "maturity_date", "purpose",
        "collateral_type", "insurance_opted", "insurance_premium", "prepayment_penalty_rate",
        "foreclosure_charges_pct", "lock_in_period_months")


def dim_loan_auto(detail: DataFrame, loans: DataFrame) -> DataFrame:
    """Vehicle terms with current loan state and a negative-equity flag."""
    e = enrich_with_current(detail, loans, "loan_account_id", "loan_account_id", _LOAN_STATE)
    return e.select(
        "loan_account_id", "customer_id", "loan_status", "current_dpd", "dpd_category", "outstanding_total",
        "interest_rate", "tenure_months", "emi_amount", "disbursement_date", "maturity_date",
        "vehicle_category", "vehicle_make", "vehicle_model", "manufacturing_year", "is_new_vehicle",
        "ex_showroom_price", "on_road_price", "down_payment_amount", "ltv_ratio", "current_market_value",
        "depreciation_rate_annual",
        is_negative_equity("outstanding_total", "current_market_value").alias("is_negative_equity"))


# ---------------------------------------------------------------- facts

FCT_REPAYMENT_COLUMNS = (
    "repayment_event_id", "loan_account_id", "loan_type", "schedule_id", "customer_id", "installment_number",
    "due_date", "amount_due", "payment_date", "amount_paid", "shortfall", "is_partial", "is_missed",
    "is_on_time", "within_grace_period", "days_late", "payment_mode", "payment_reference", "nach_presented",
    "nach_return_reason", "grace_period_used", "penalty_charged", "penal_interest_rate", "dpd_at_event",
    "loan_status_at_event", "consecutive_missed_at_event", "salary_credited_this_month",
)

FCT_BOUNCE_COLUMNS = (
    "bounce_id", "loan_account_id", "loan_type", "repayment_event_id", "customer_id", "nach_debit_date",
    "nach_debit_timestamp", "amount_attempted", "return_date", "return_reason", "return_code",
    "bank_charges_applied", "gst_on_charges", "retry_attempted", "retry_outcome", "consecutive_bounce_count",
    "is_first_bounce", "account_balance_at_debit", "shortfall_at_bounce", "is_severe_bounce",
)


def fct_repayment_events(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Installment outcomes plus the loan's current product type."""
    e = enrich_with_current(events, loans, "loan_account_id", "loan_account_id", ["loan_type"])
    return e.select(*FCT_REPAYMENT_COLUMNS)


def fct_nach_bounces(bounces: DataFrame, loans: DataFrame) -> DataFrame:
    """Failed auto-debits plus the loan's current product type."""
    e = enrich_with_current(bounces, loans, "loan_account_id", "loan_account_id", ["loan_type"])
    return e.select(*FCT_BOUNCE_COLUMNS)


# ---------------------------------------------------------------- KPIs

def _with_all_row(per_group: DataFrame, group_col: str, count_cols: Sequence[str]) -> DataFrame:
    """Append an ``ALL`` row summing the per-group counts.

    The total is an aggregate of the already-aggregated groups, so the input
    is scanned and shuffled once; with no groups the ALL row still appears.
    """
    sums = [F.sum(c).alias(c) for c in count_cols]
    total = per_group.agg(*sums).select(F.lit("ALL").alias(group_col), *count_cols)
    return per_group.unionByName(total)


def kpi_portfolio_default_rate(loans: DataFrame) -> DataFrame:
    """Default rate of current loans with a known type, per type plus ``ALL``."""
    cur = current_rows(loans).filter(F.col("loan_type").isNotNull())
    per_type = cur.groupBy("loan_type").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum(F.when(F.col("loan_status").isin(*DEFAULTED_STATES), 1).otherwise(0)).cast("bigint").alias("defaulted_loans"))
    out = _with_all_row(per_type, "loan_type", ["total_loans", "defaulted_loans"])
    out = out.withColumn("total_loans", F.coalesce("total_loans", F.lit(0)).cast("bigint"))
    return (out.select("loan_type", "total_loans", "defaulted_loans",
                       ratio("defaulted_loans", "total_loans", 4).alias("default_rate"))
            .orderBy("loan_type"))


def kpi_npa_by_persona(loans: DataFrame, customer_history: DataFrame) -> DataFrame:
    """NPA and severely delinquent loans per persona of the customer's open version."""
    cur = current_rows(loans).select("customer_id", "loan_status", "dpd_category")
    people = customer_history.filter(F.col("valid_to").isNull()).select(F.col("customer_id").alias("_cid"), "persona")
    joined = cur.join(people, cur["customer_id"] == people["_cid"], "inner")
    agg = joined.groupBy("persona").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum(F.when(F.col("loan_status") == "NPA", 1).otherwise(0)).cast("bigint").alias("npa_loans"),
        F.sum(F.when(F.col("dpd_category").isin(*SEVERE_DPD_BANDS), 1).otherwise(0)).cast("bigint")
        .alias("severely_delinquent_loans"))
    return (agg.select("persona", "total_loans", "npa_loans", ratio("npa_loans", "total_loans", 4).alias("npa_rate"),
                       "severely_delinquent_loans")
            .orderBy(F.col("npa_rate").desc_nulls_last(), F.col("persona").asc_nulls_last()))


def status_at_month_ends(cdc_staged: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """The status of every loan at each month end (UTC) from its first version on.

    Each version is expanded to the month ends inside its validity interval
    (a bounded ``sequence`` per row), so no range join is needed.
    """
    versions = loan_versions(cdc_staged).select("loan_account_id", "loan_status", "valid_from", "valid_to")
    lo, hi = F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month))
    # First month end at or after valid_from, last month end before valid_to.
    start = F.trunc(F.to_date(F.timestamp_micros(F.unix_micros("valid_from"))), "month")
    start_month = F.when(F.unix_micros("valid_from") <= F.unix_micros(_month_end_of(start)), start).otherwise(F.add_months(start, 1))
    end_excl = F.col("valid_to")
    last_candidate = F.trunc(F.to_date(F.timestamp_micros(F.unix_micros(end_excl))), "month")
    # month m counts while month_end(m) < valid_to
    end_month = F.when(end_excl.isNull(), hi).otherwise(
        F.when(F.unix_micros(_month_end_of(last_candidate)) < F.unix_micros(end_excl), last_candidate)
        .otherwise(F.add_months(last_candidate, -1)))
    s = F.greatest(start_month, lo)
    e = F.least(end_month, hi)
    return (versions.withColumn("_s", s).withColumn("_e", e).filter(F.col("_s") <= F.col("_e"))
            .select("loan_account_id", "loan_status",
                    F.explode(F.sequence("_s", "_e", F.expr("interval 1 month"))).alias("month")))


def monthly_default_rate(cdc_staged: DataFrame, disbursements: DataFrame, applications: DataFrame,
                         first_month: str = "2023-01-01", last_month: str = "2024-12-01") -> DataFrame:
    """Default rate by loan type at every month end from the versions in force then."""
    expanded = status_at_month_ends(cdc_staged, first_month, last_month)
    apps = (disbursements.select("loan_account_id", "application_id")
            .join(applications.select(F.col("application_id").alias("_a"), "loan_type"),
                  F.col("application_id") == F.col("_a"), "left")
            .select(F.col("loan_account_id").alias("_l"), "loan_type"))
    typed = expanded.join(apps, expanded["loan_account_id"] == apps["_l"], "left").filter(F.col("loan_type").isNotNull())
    per = typed.groupBy("month", "loan_type").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum(F.when(F.col("loan_status").isin(*DEFAULTED_STATES), 1).otherwise(0)).cast("bigint").alias("defaulted_loans"))
    total = per.groupBy("month").agg(F.sum("total_loans").alias("total_loans"),
                                     F.sum("defaulted_loans").alias("defaulted_loans")).withColumn("loan_type", F.lit("ALL"))
    out = per.unionByName(total)
    return (out.select("month", "loan_type", F.col("total_loans").cast("bigint"), F.col("defaulted_loans").cast("bigint"),
                    ratio("defaulted_loans", "total_loans", 4).alias("default_rate"))
            .orderBy("month", "loan_type"))


def _month_end_of(month_first: Column) -> Column:
    return F.timestamp_micros(F.unix_date(F.add_months(month_first, 1)).cast("long") * F.lit(86_400_000_000) - F.lit(1))
