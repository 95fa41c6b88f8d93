"""The lender's data-quality rules, violation log, declared tests and business checks.

Every rule returns rows of one fixed shape: ``record_id, source_table,
violation_type, violation_details, source_created_at``.  Details are a short
sentence quoting the offending value; a NULL value makes the sentence NULL
except where a rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rupeeline.operators.joins import orphans
from rupeeline.operators.quality import DataTest, accepted_values, duplicate_keys, freshness, run_checks
from rupeeline.plans.loans import ALLOWED_TRANSITIONS
from rupeeline.operators.history import flag_state_jumps

VIOLATION_COLUMNS = ("record_id", "source_table", "violation_type", "violation_details", "source_created_at")

# Indian bank branch code: four capital letters, a zero, six capitals or digits; only a line feed may follow.
IFSC_PATTERN = r"(?d)^[A-Z]{4}0[A-Z0-9]{6}$"
CIBIL_MIN, CIBIL_MAX = 300, 900
LTV_LIMIT = 0.90
ADULT_MONTHS = 18 * 12


def _violation(df: DataFrame, record_id: Column | str, table: str, vtype: str, details: Column,
               created: Column | str) -> DataFrame:
    rid = F.col(record_id) if isinstance(record_id, str) else record_id
    ts = F.col(created) if isinstance(created, str) else created
    return df.select(rid.cast("string").alias("record_id"), F.lit(table).alias("source_table"),
                     F.lit(vtype).alias("violation_type"), details.alias("violation_details"),
                     ts.alias("source_created_at"))


def _text(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def _instant_text(c: str | Column) -> Column:
    """ISO-8601 text of an instant in UTC (the session zone is UTC), with the fraction of a second if it has one."""
    text = F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(text, r"\.?0*$", ""), F.lit("Z"))


def _number_text(c: str) -> Column:
    """A number in full, without an exponent or trailing zeros."""
    return F.regexp_replace(F.col(c).cast("decimal(38,15)").cast("string"), r"\.?0+$", "")


def pan_checksum_failure(customers: DataFrame) -> DataFrame:
    """Customer ids held by more than one customer row (the name is historical)."""
    d = duplicate_keys(customers, "customer_id", "created_at")
    return _violation(d, "customer_id", "customers", "pan_checksum_failure",
                      F.concat(F.lit("customer_id "), _text("customer_id"), F.lit(" appears in "),
                               _text("rows"), F.lit(" customer rows")), "latest")


def underage_customer(customers: DataFrame, as_of_date: Column) -> DataFrame:
    """Customers born less than 18 years before ``as_of_date``."""
    limit = F.add_months(as_of_date, -ADULT_MONTHS)
    d = customers.filter(F.col("date_of_birth") > limit)
    return _violation(d, "customer_id", "customers", "underage_customer",
                      F.concat(F.lit("date_of_birth "), _text("date_of_birth"),
                               F.lit(" is less than 18 years before "), _text(as_of_date)), "created_at")


def duplicate_txn_diff_amount(txns: DataFrame) -> DataFrame:
    """Transaction ids held by more than one row, even with equal amounts."""
    d = duplicate_keys(txns, "transaction_id", "created_at", distinct_of="amount")
    return _violation(d, "transaction_id", "transactions", "duplicate_txn_diff_amount",
                      F.concat(F.lit("transaction_id "), _text("transaction_id"), F.lit(" appears in "),
                               _text("rows"), F.lit(" rows with "), _text("distinct_values"),
                               F.lit(" distinct amounts")), "latest")


def cibil_out_of_range(pulls: DataFrame) -> DataFrame:
    """Bureau pulls whose score is outside 300 to 900."""
    s = F.col("cibil_score")
    d = pulls.filter(s.isNotNull() & ((s < CIBIL_MIN) | (s > CIBIL_MAX)))
    return _violation(d, "bureau_pull_id", "bureau_pulls", "cibil_out_of_range",
                      F.concat(F.lit("cibil_score "), _text(s), F.lit(" is outside 300 to 900")), "created_at")


def missing_required_field(apps: DataFrame) -> DataFrame:
    """Applications lacking a customer, an amount or a loan type, naming each missing field."""
    fields = ("customer_id", "applied_amount", "loan_type")
    d = apps.filter(F.col(fields[0]).isNull() | F.col(fields[1]).isNull() | F.col(fields[2]).isNull())
    details = F.concat_ws(", ", *[F.when(F.col(f).isNull(), F.lit(f"{f} is null")) for f in fields])
    return _violation(d, "application_id", "loan_applications", "missing_required_field", details, "created_at")


def invalid_ifsc(disb: DataFrame) -> DataFrame:
    """Disbursements whose beneficiary branch code is malformed."""
    code = F.col("beneficiary_ifsc")
    d = disb.filter(code.isNotNull() & ~code.rlike(IFSC_PATTERN))
    return _violation(d, "disbursement_id", "disbursements", "invalid_ifsc",
                      F.concat(F.lit("beneficiary_ifsc '"), code, F.lit("' does not match the branch code format")),
                      "created_at")


def utr_collision(disb: DataFrame) -> DataFrame:
    """Transfer reference numbers shared by several disbursements; NULLs form one group."""
    d = duplicate_keys(disb, "utr_number", "created_at", member="disbursement_id")
    return _violation(d, "member", "disbursements", "utr_collision",
                      F.concat(F.lit("utr_number "), _text("utr_number"), F.lit(" is shared by "),
                               _text("rows"), F.lit(" disbursements")), "latest")


def ltv_breach(home: DataFrame) -> DataFrame:
    """Home loans whose loan-to-value ratio exceeds 0.90."""
    d = home.filter(F.col("ltv_ratio") > LTV_LIMIT)
    return _violation(d, "loan_account_id", "loan_home_detail", "ltv_breach",
                      F.concat(F.lit("ltv_ratio "), _number_text("ltv_ratio"),
                               F.lit(" exceeds 0.90")), "created_at")


def future_timestamp(txns: DataFrame, as_of: Column) -> DataFrame:
    """Transactions stamped after the run's clock."""
    d = txns.filter(F.col("transaction_timestamp") > as_of)
    return _violation(d, "transaction_id", "transactions", "future_timestamp",
                      F.concat(F.lit("transaction_timestamp "), _instant_text("transaction_timestamp"),
                               F.lit(" is after "), _instant_text(as_of)), "created_at")


def orphan_cdc_customer(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer change events whose customer is unknown or missing."""
    d = orphans(updates, customers, "customer_id", "customer_id", null_is_orphan=True)
    return _violation(d, "cdc_event_id", "cdc_customer_updates", "orphan_cdc_customer",
                      F.concat(F.lit("customer_id "), _text("customer_id"), F.lit(" is not a known customer")),
                      "file_batch_timestamp")


def state_jump_violation(cdc_staged: DataFrame) -> DataFrame:
    """Loan status changes outside the allowed transition table."""
    d = cdc_staged.filter(flag_state_jumps(cdc_staged, ALLOWED_TRANSITIONS))
    details = F.concat(F.lit("status moved from "), F.coalesce(F.col("before_loan_status"), F.lit("NULL")),
                       F.lit(" to "), F.col("after_loan_status"))
    return _violation(d, "cdc_event_id", "cdc_loan_status", "state_jump_violation", details, "commit_timestamp")


def negative_amount(txns: DataFrame) -> DataFrame:
    """Transactions whose amount is zero or negative."""
    d = txns.filter(F.col("amount") <= 0)
    return _violation(d, "transaction_id", "transactions", "negative_amount",
                      F.concat(F.lit("amount "), _number_text("amount"),
                               F.lit(" is zero or negative")), "created_at")


def all_rules(t: dict[str, DataFrame], as_of: Column, as_of_date: Column) -> list[DataFrame]:
    """The twelve rules over staged tables keyed by landing name."""
    return [
        pan_checksum_failure(t["customers"]),
        underage_customer(t["customers"], as_of_date),
        duplicate_txn_diff_amount(t["transactions"]),
        cibil_out_of_range(t["bureau_pulls"]),
        missing_required_field(t["loan_applications"]),
        invalid_ifsc(t["disbursements"]),
        utr_collision(t["disbursements"]),
        ltv_breach(t["loan_home_detail"]),
        future_timestamp(t["transactions"], as_of),
        orphan_cdc_customer(t["cdc_customer_updates"], t["customers"]),
        state_jump_violation(t["cdc_loan_status"]),
        negative_amount(t["transactions"]),
    ]


def dq_violations(t: dict[str, DataFrame], as_of: Column, as_of_date: Column) -> DataFrame:
    """One log of all rule violations with a stable id and the run instant."""
    rules = all_rules(t, as_of, as_of_date)
    log = rules[0]
    for r in rules[1:]:
        log = log.unionByName(r)
    vid = F.md5(F.concat_ws("|", "source_table", "record_id", "violation_type"))
    return log.select(vid.alias("violation_id"), *VIOLATION_COLUMNS, as_of.alias("detected_at"))


def kpi_dq_violation_summary(log: DataFrame) -> DataFrame:
    """Violations per rule and table with their share of all violations."""
    per = log.groupBy("violation_type", "source_table").agg(F.count(F.lit(1)).alias("violation_count"))
    total = per.agg(F.sum("violation_count").alias("_all"))
    return (per.crossJoin(F.broadcast(total))
            .select("violation_type", "source_table", "violation_count",
                    F.round(F.col("violation_count") / F.col("_all"), 4).alias("pct_of_all_violations"))
            .orderBy(F.col("violation_count").desc(), "violation_type", "source_table"))


def dq_summary(kpi: DataFrame) -> DataFrame:
    """Which problems exist and how often, largest first."""
    return (kpi.select("violation_type", "violation_count", "pct_of_all_violations")
            .orderBy(F.col("violation_count").desc(), "violation_type"))


def declared_tests(as_of: Column, as_of_date: Column) -> list[DataTest]:
    """The twenty declared tests on staging and on the transaction features."""
    tf = "transaction_features"
    return [
        DataTest("customers", "customer_id", "not_null", "error"),
        DataTest("customers", "pan_number", "not_null", "error"),
        DataTest("customers", "customer_id", "unique", "warn"),
        DataTest("customers", "date_of_birth", "expression", "warn",
                 F.col("date_of_birth") <= F.add_months(as_of_date, -ADULT_MONTHS)),
        DataTest("loan_applications", "customer_id", "not_null", "warn"),
        DataTest("loan_applications", "applied_amount", "not_null", "warn"),
        DataTest("loan_applications", "loan_type", "not_null", "warn"),
        DataTest("disbursements", "utr_number", "unique", "warn"),
        DataTest("disbursements", "beneficiary_ifsc", "expression", "warn",
                 F.col("beneficiary_ifsc").rlike(IFSC_PATTERN)),
        DataTest("transactions", "transaction_id", "not_null", "error"),
        DataTest("transactions", "amount", "expression", "warn", F.col("amount") > 0),
        DataTest("transactions", "transaction_timestamp", "expression", "warn",
                 F.col("transaction_timestamp") <= as_of),
        DataTest("loan_home_detail", "ltv_ratio", "expression", "warn", F.col("ltv_ratio") <= LTV_LIMIT),
        DataTest("cdc_customer_updates", "customer_id", "relationship", "warn",
                 parent_table="customers", parent_column="customer_id"),
        DataTest(tf, "transaction_id", "not_null", "error"),
        DataTest(tf, "velocity_1hr", "expression", "error", F.col("velocity_1hr") >= 1),
        DataTest(tf, "velocity_24hr", "expression", "error", F.col("velocity_24hr") >= F.col("velocity_1hr")),
        DataTest(tf, "amount_vs_30d_avg_ratio", "expression", "warn",
                 F.col("amount_vs_30d_avg_ratio").between(-1000, 1000)),
        DataTest(tf, "time_since_last_txn_mins", "expression", "warn", F.col("time_since_last_txn_mins") >= 0),
        DataTest(tf, "transaction_id", "unique", "warn"),
    ]


def run_data_tests(tables: dict[str, DataFrame], as_of: Column, as_of_date: Column) -> DataFrame:
    return run_checks(tables, declared_tests(as_of, as_of_date))


def business_rule_checks(t: dict[str, DataFrame], as_of: Column, tolerance: float = 0.01) -> DataFrame:
    """Six business checks, failing rows counted per check (NULLs never fail)."""
    tx = t["transactions"].agg(
        F.count_if(F.col("amount") <= 0).alias("amount_sign"),
        F.count_if(F.col("transaction_timestamp") > as_of).alias("no_future_dates"))
    pulls = t["bureau_pulls"].agg(
        F.count_if((F.col("cibil_score") < CIBIL_MIN) | (F.col("cibil_score") > CIBIL_MAX)).alias("score_range"))
    emi = t["underwriting_decisions"].agg(F.count_if(F.col("emi_amount") <= 0).alias("positive_emi"))
    d = t["disbursements"].select("application_id", "disbursed_amount")
    u = t["underwriting_decisions"].select(F.col("application_id").alias("_a"), "approved_amount")
    within = (d.join(u, d["application_id"] == u["_a"], "inner")
              .agg(F.count_if(F.col("disbursed_amount") > F.col("approved_amount") * F.lit(1 + tolerance))
                   .alias("disbursed_within_approved")))
    dpd = t["repayment_events"].agg(F.count_if(F.col("dpd_at_event") < 0).alias("non_negative_dpd"))
    row = tx.crossJoin(pulls).crossJoin(emi).crossJoin(within).crossJoin(dpd)
    names = ["amount_sign", "score_range", "positive_emi", "disbursed_within_approved", "no_future_dates",
             "non_negative_dpd"]
    entries = [F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failures")) for n in names]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


# Declared enumerations checked by accepted_values_check.
ENUMERATIONS = (
    ("loan_applications", "loan_type", ("PERSONAL", "HOME", "AUTO", "CREDIT_CARD")),
    ("customers", "persona", ("PRIME", "NEAR_PRIME", "SUBPRIME", "STRESSED")),
    ("underwriting_decisions", "decision", ("APPROVED", "REJECTED")),
    ("cdc_loan_status", "__change_type", ("INSERT", "UPDATE")),
    ("cdc_customer_updates", "__change_type", ("INSERT", "UPDATE")),
)


def accepted_values_check(raw: dict[str, DataFrame]) -> DataFrame:
    parts = [accepted_values(raw[table], table, column, values) for table, column, values in ENUMERATIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Column holding each source table's load time.
FRESHNESS_COLUMNS = {
    "customers": "created_at", "loan_applications": "created_at", "bureau_pulls": "created_at",
    "underwriting_decisions": "created_at", "disbursements": "created_at", "repayment_events": "created_at",
    "nach_bounces": "created_at", "transactions": "created_at", "loan_home_detail": "created_at",
    "credit_card_detail": "created_at", "cdc_loan_status": "file_batch_timestamp",
    "cdc_customer_updates": "file_batch_timestamp",
}


def source_freshness(raw: dict[str, DataFrame], as_of: Column) -> DataFrame:
    parts = [freshness(raw[t], t, c, as_of) for t, c in FRESHNESS_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
