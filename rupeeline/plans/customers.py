"""Customer history (type-2 snapshots) and masked customer exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rupeeline.functions.columns import mask_aadhaar, mask_pan
from rupeeline.operators.history import latest_per_key, scd2_snapshot

# Attributes whose change opens a new customer version.  Persona is not
# checked, so a change to persona alone never opens one.
SNAPSHOT_CHECK_COLUMNS = (
    "employment_type", "monthly_income", "employer_name", "city", "state", "pin_code",
    "kyc_status", "customer_segment", "is_active",
)


def snapshot_rows(customers: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """The customer rows one snapshot run sees: latest ``updated_at`` per id."""
    rows = customers if cutoff is None else customers.filter(F.col("updated_at") < cutoff)
    return latest_per_key(rows, "customer_id", "updated_at").select(*customers.columns)


def customer_snapshot_run(history: DataFrame | None, customers: DataFrame, run_at: Column,
                          cutoff: Column | None = None) -> DataFrame:
    """Merge one snapshot run into the customer history."""
    return scd2_snapshot(history, snapshot_rows(customers, cutoff), "customer_id", SNAPSHOT_CHECK_COLUMNS, run_at)


# Attributes that the customer change log records, each with its value before and after.
LOGGED_COLUMNS = ("employment_type", "employer_name", "monthly_income", "city", "kyc_status", "customer_segment")
MASTER_COLUMNS = ("full_name", "date_of_birth", "gender", "persona", "customer_since_date")


def dim_customer(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Type-2 customer history from the change log: a version for each change, and one from before the first.

    The opening version begins when the customer was created and has the values that the first change
    replaced, or the master record's if nothing ever changed. It is left out if the log reaches back
    further. Changes without a customer are ignored; customers known from the log alone have no master data.
    """
    logged = changes.where(F.col("customer_id").isNotNull())
    order = ["commit_timestamp", "sequence_number", "cdc_event_id"]
    versions = logged.select("customer_id", *[F.col(f"after_{c}").alias(c) for c in LOGGED_COLUMNS], "change_reason", "triggered_by",
                             F.col("commit_timestamp").alias("valid_from"), *order[1:])
    first = logged.groupBy("customer_id").agg(F.min_by(
        F.struct("commit_timestamp", *[F.col(f"before_{c}").alias(c) for c in LOGGED_COLUMNS]), F.struct(*order)).alias("_first"))
    master = customers.groupBy("customer_id").agg(
        F.min("created_at").alias("_created"), F.max_by(F.struct(*MASTER_COLUMNS, *LOGGED_COLUMNS), "updated_at").alias("_master"))
    before = F.col("_first").isNull() | (F.col("_first.commit_timestamp") > F.col("_created"))
    opening = master.join(first, "customer_id", "left").where(before).select(
        "customer_id", *[F.when(F.col("_first").isNull(), F.col(f"_master.{c}")).otherwise(F.col(f"_first.{c}")).alias(c) for c in LOGGED_COLUMNS],
        F.col("_created").alias("valid_from"))
    by_time = Window.partitionBy("customer_id").orderBy("valid_from", *order[1:])
    following = F.lead(F.struct("valid_from")).over(by_time)
    return (versions.unionByName(opening, allowMissingColumns=True).withColumn("_next", following)
            .join(master.select("customer_id", "_master"), "customer_id", "left")
            .select("customer_id", *[f"_master.{c}" for c in MASTER_COLUMNS], *LOGGED_COLUMNS, "change_reason", "triggered_by", "valid_from",
                    F.col("_next.valid_from").alias("valid_to"), F.col("_next").isNull().alias("is_current")))


def open_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("valid_to").isNull())


def masked_customers(customers: DataFrame, authorized: bool | Column = False) -> DataFrame:
    """Customer rows with PAN and Aadhaar masked unless the reader is authorized."""
    return customers.withColumns({
        "pan_number": mask_pan("pan_number", authorized),
        "aadhaar_last4": mask_aadhaar("aadhaar_last4", authorized),
    })
