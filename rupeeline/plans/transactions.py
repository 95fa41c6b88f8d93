"""Transaction features: seven fraud signals recomputed from each customer's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rupeeline.functions.columns import (
    MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, is_night_transaction,
)
from rupeeline.operators.windows import BUCKET, CORE, COUNT, SUM, spread, trailing_count, trailing_total, with_history
from rupeeline.session import checkpoint_dir
from rupeeline.sources.monthly import MONTH, MonthlyTable, replace_months

FCT_TRANSACTION_COLUMNS = (
    "transaction_id", "customer_id", "account_id", "loan_account_id", "transaction_type", "transaction_mode",
    "amount", "transaction_date", "transaction_timestamp", "merchant_category", "device_id", "channel",
    "velocity_1hr", "velocity_24hr", "amount_vs_30d_avg_ratio", "is_new_device", "is_new_merchant_category",
    "is_night_transaction", "time_since_last_txn_mins", "is_fraud", "fraud_type", "fraud_scenario_id",
    "distance_from_home_km",
)

_SOURCE_COLUMNS = (
    "transaction_id", "customer_id", "account_id", "loan_account_id", "transaction_type", "transaction_mode",
    "amount", "transaction_date", "transaction_timestamp", "merchant_category", "device_id", "channel",
    "is_fraud", "fraud_type", "fraud_scenario_id", "distance_from_home_km",
)

AMOUNT_BASELINE_DAYS = 30
NEW_CATEGORY_DAYS = 90
DEFAULT_BUCKET_DAYS = 1
# Transactions of one customer whose windows are computed as one group.
CUSTOMER_ROWS = 10_000


def transaction_features(txns: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS, expected_rows: int = 0,
                         customer_rows: int = CUSTOMER_ROWS) -> DataFrame:
    """Every transaction with velocity, amount ratio, novelty, night and gap signals.

    Per customer, with ``t`` the transaction time (equal times are peers):

    * ``velocity_1hr`` / ``velocity_24hr``: rows in ``[t-1h, t]`` / ``[t-24h, t]``.
    * ``amount_vs_30d_avg_ratio``: amount over the mean amount of
      ``[t-30d, t-1s]`` (the amount itself when empty), 4 places, NULL for a
      zero mean.
    * ``is_new_device``: ``t`` is the customer's first time with the device.
    * ``is_new_merchant_category``: no row in the category in ``[t-90d, t-1s]``.
    * ``is_night_transaction``: UTC hour 23 to 4.
    * ``time_since_last_txn_mins``: whole-second gap to the previous row by
      ``(t, transaction_id)``, in minutes to 2 places.

    Windows run per customer and bucket of ``bucket_days`` days, so a very busy customer is
    spread over many tasks.  ``bucket_days`` must divide 30 and be at most 10.
    With ``expected_rows``, their number bounds what one task gets, and only customers with more than
    ``customer_rows`` transactions are dealt into buckets.
    """
    span, rest = divmod(AMOUNT_BASELINE_DAYS, bucket_days)
    if rest:
        raise ValueError(f"bucket_days must divide {AMOUNT_BASELINE_DAYS}")
    base = txns.select(*_SOURCE_COLUMNS).withColumn("_t", F.unix_micros("transaction_timestamp"))
    rows = with_history(base, "customer_id", "_t", "amount", ["device_id", "merchant_category"],
                        bucket_days * MICROS_PER_DAY, span, whole_up_to=customer_rows if expected_rows else 0)

    part = ["customer_id", BUCKET]
    rows = spread(rows, expected_rows, *part)
    baseline = (AMOUNT_BASELINE_DAYS * MICROS_PER_DAY, MICROS_PER_SECOND)
    total = trailing_total(part, "_t", SUM, *baseline)
    count = trailing_total(part, "_t", COUNT, *baseline)
    mean = F.when(count > 0, total.cast("double") / count).otherwise(F.col("amount"))
    prev = F.lag("_t").over(Window.partitionBy(*part).orderBy("_t", "transaction_id"))
    dev_before = F.count(F.lit(1)).over(Window.partitionBy(*part, "device_id").orderBy("_t")
                                        .rangeBetween(Window.unboundedPreceding, -1))
    cat_latest = F.max("_t").over(Window.partitionBy(*part, "merchant_category").orderBy("_t")
                                  .rangeBetween(Window.unboundedPreceding, -MICROS_PER_SECOND))
    # The gap comes first: the windows by time alone then find their rows in order.
    out = (rows
           .withColumn("_prev", prev)
           .withColumn("velocity_1hr", trailing_count(part, "_t", MICROS_PER_HOUR))
           .withColumn("velocity_24hr", trailing_count(part, "_t", 24 * MICROS_PER_HOUR))
           .withColumn("amount_vs_30d_avg_ratio", F.round(F.try_divide(F.col("amount"), mean), 4))
           .withColumn("_dev_before", dev_before)
           .withColumn("_cat_latest", cat_latest)
           .filter(F.col(CORE)))
    seconds = F.floor(F.col("_t") / F.lit(MICROS_PER_SECOND))
    prev_seconds = F.floor(F.col("_prev") / F.lit(MICROS_PER_SECOND))
    return out.select(
        *[c for c in FCT_TRANSACTION_COLUMNS[:12]],
        "velocity_1hr", "velocity_24hr", "amount_vs_30d_avg_ratio",
        F.when(F.col("device_id").isNull(), F.lit(False)).otherwise(F.col("_dev_before") == 0).alias("is_new_device"),
        F.when(F.col("merchant_category").isNull(), F.lit(False))
        .otherwise(F.col("_cat_latest").isNull()
                   | (F.col("_cat_latest") < F.col("_t") - F.lit(NEW_CATEGORY_DAYS * MICROS_PER_DAY)))
        .alias("is_new_merchant_category"),
        is_night_transaction("transaction_timestamp").alias("is_night_transaction"),
        F.round((seconds - prev_seconds) / F.lit(60.0), 2).alias("time_since_last_txn_mins"),
        "is_fraud", "fraud_type", "fraud_scenario_id", "distance_from_home_km")


def month_of(time: Column) -> Column:
    """Year and month as one number, such as 202412."""
    return (F.year(time) * 100 + F.month(time)).cast("int")


def device_times(rows: DataFrame) -> DataFrame:
    """First and last time of each customer's devices in each month: all that later signals need of old months."""
    return rows.groupBy(MONTH, "customer_id", "device_id").agg(
        F.min("transaction_timestamp").alias("first_time"), F.max("transaction_timestamp").alias("last_time"))


def add_transactions(table: MonthlyTable, update: str, arrived: DataFrame) -> MonthlyTable:
    """Add newly arrived transactions to a stored fact table, as if it had been built from all rows at once.

    A signal depends on a customer's earlier rows only. So nothing changes but the new rows and those stored
    rows of their customers that are as late as the earliest new one or later. They are computed again from
    the 90 days before and, for what is older, from the devices' first and last times. Months without such a
    row stay as they are. An update that the table contains already, or one without rows, changes nothing.
    """
    if update in table.updates:
        return table
    arrived, spark, time = arrived.select(*_SOURCE_COLUMNS), arrived.sparkSession, F.col("transaction_timestamp")
    if table.months():
        # Several steps read what arrived: it is kept, so that they don't each search all landing files for it.
        checkpoint_dir(spark)
        arrived = arrived.checkpoint()
    if arrived.isEmpty():
        return table
    if not table.months():
        return replace_months(table, update, transaction_features(arrived, expected_rows=arrived.count()).withColumn(MONTH, month_of(time)), device_times)

    touched = (arrived.groupBy(F.col("customer_id").alias("_customer")).agg(F.min(time).alias("_from"))
               .withColumn("_since", month_of(F.col("_from") - F.expr(f"INTERVAL {NEW_CATEGORY_DAYS} DAYS"))).checkpoint())
    of_customer = F.col("customer_id").eqNullSafe(F.col("_customer"))
    since = touched.agg(F.min("_since")).first()[0]
    stored, expected = arrived.limit(0), arrived.count()
    if recent := table.read(spark, [m for m in table.months() if m >= since]):
        expected += recent.count()
        stored = recent.select(*_SOURCE_COLUMNS).join(touched, of_customer).where(month_of(time) >= F.col("_since")).select(*_SOURCE_COLUMNS)
    devices = table.read(spark, part="summary").join(touched, of_customer)
    older = (devices.where(month_of(F.col("last_time")) < F.col("_since"))
             .select("customer_id", "device_id", F.explode(F.array("first_time", "last_time")).alias("transaction_timestamp")))
    facts = (transaction_features(arrived.unionByName(stored).unionByName(older, allowMissingColumns=True), expected_rows=expected)
             .join(touched, of_customer).where(time >= F.col("_from")).select(*FCT_TRANSACTION_COLUMNS))

    months = (devices.where(F.col("last_time") >= F.col("_from")).select(month_of(F.col("last_time")).alias(MONTH))
              .union(arrived.select(month_of(time))).distinct())
    if same := table.read(spark, [r[0] for r in months.collect()]):
        unchanged = same.join(touched, of_customer, "left").where(F.col("_from").isNull() | (time < F.col("_from")))
        facts = facts.unionByName(unchanged.select(*FCT_TRANSACTION_COLUMNS))
    return replace_months(table, update, facts.withColumn(MONTH, month_of(time)), device_times)
