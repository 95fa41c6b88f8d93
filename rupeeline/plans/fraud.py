"""Fraud reporting, signal profiling, temporal split, sampling and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rupeeline.functions.columns import month_start, ratio
from rupeeline.operators.ranking import (
    assign_split, date_cut_approx, date_cut_exact, ranking_metrics, stack_columns, threshold_counts,
    threshold_curve,
)
from rupeeline.operators.sampling import undersample

# Source-system signals profiled as fraud scores (higher means riskier).
SUPPLIED_SIGNALS = ("velocity_1hr", "velocity_24hr", "amount_vs_30d_avg_ratio")

FRAUD_NUMERIC = ("amount", "distance_from_home_km", "velocity_1hr", "velocity_24hr", "amount_vs_30d_avg_ratio",
                 "time_since_last_txn_mins")
FRAUD_BOOLEAN = ("is_new_device", "is_new_merchant_category", "is_night_transaction")
FRAUD_CATEGORICAL = ("transaction_type", "transaction_mode", "channel")

TRAIN_NEGATIVES_PER_POSITIVE = 50
TEST_NEGATIVE_CAP = 500_000
SAMPLE_SEED = 42
ROW_IDENTITY = ("transaction_id", "transaction_timestamp", "amount")


def kpi_fraud_incidence(txns: DataFrame) -> DataFrame:
    """Fraud rows per fraud type plus ``ALL``, each against all transactions.

    One aggregation over (label, type) feeds both the per-type rows and the
    totals, so the transaction table is scanned once.
    """
    g = txns.groupBy(F.coalesce(F.col("is_fraud"), F.lit(False)).alias("_f"), "fraud_type").agg(
        F.count(F.lit(1)).alias("_n"))
    total = g.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_transactions"))
    frauds = g.filter(F.col("_f")).select("fraud_type", F.col("_n").alias("fraud_transactions"))
    all_row = frauds.agg(F.coalesce(F.sum("fraud_transactions"), F.lit(0)).alias("fraud_transactions")) \
        .select(F.lit("ALL").alias("fraud_type"), "fraud_transactions")
    rows = frauds.unionByName(all_row).crossJoin(F.broadcast(total))
    return (rows.select("fraud_type", F.col("fraud_transactions").cast("bigint"), "total_transactions",
                        ratio("fraud_transactions", "total_transactions", 6).alias("fraud_incidence_rate"))
            .orderBy(F.col("fraud_transactions").desc(), F.col("fraud_type").asc_nulls_last()))


def fraud_by_channel_month(txns: DataFrame) -> DataFrame:
    """Monthly fraud counts and amounts per channel and type, with the channel's monthly volume."""
    g = txns.groupBy(month_start("transaction_date").alias("month"), "channel", "fraud_type").agg(
        F.count_if(F.col("is_fraud")).alias("fraud_transactions"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_amount"),
        F.count(F.lit(1)).alias("_n"))
    volume = F.sum("_n").over(Window.partitionBy("month", "channel"))
    return (g.withColumn("total_transactions", volume).filter(F.col("fraud_transactions") > 0)
            .select("month", "channel", "fraud_type", F.col("fraud_transactions").cast("bigint"),
                    "fraud_amount", F.col("total_transactions").cast("bigint")))


def class_balance(df: DataFrame, label: str, out: str = "rows") -> DataFrame:
    """Rows per label value, NULL its own row."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(out))


def profile_column(df: DataFrame, column: str) -> DataFrame:
    """Value counts of a column, largest first, with the column's minimum on every row."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    smallest = counts.agg(F.min("value").alias("min_value"))
    return (counts.crossJoin(F.broadcast(smallest))
            .orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last()))


def fraud_signal_curve(txns: DataFrame, signal: str = "amount_vs_30d_avg_ratio") -> DataFrame:
    return threshold_curve(txns, signal, "is_fraud")


def fraud_signal_metrics(txns: DataFrame, signals=SUPPLIED_SIGNALS) -> DataFrame:
    """ROC AUC, KS and average precision of each supplied signal, from one scan; one without values has 0 rows."""
    long = stack_columns(txns, list(signals), ["is_fraud"])
    counts = threshold_counts(long, "value", "is_fraud", group=["signal"])
    listed = txns.sparkSession.createDataFrame([(s,) for s in signals], "signal string")
    metrics = F.broadcast(listed).join(ranking_metrics(counts, group=["signal"]), "signal", "left")
    return metrics.fillna(0, ["rows", "positives"]).select("signal", "rows", "positives", "roc_auc", "ks",
                                                           "average_precision")


def fraud_split_cut_date(txns: DataFrame) -> DataFrame:
    return date_cut_approx(txns, "transaction_date", 0.85)


def temporal_split(txns: DataFrame) -> DataFrame:
    """Every row with ``split``: train up to the exact 85th-percentile date, test after."""
    return assign_split(txns, "transaction_date", date_cut_exact(txns, "transaction_date", 85, 100))


def fraud_temporal_split(txns: DataFrame) -> DataFrame:
    return temporal_split(txns).select("transaction_id", "transaction_date", "is_fraud", "split")


def training_sample(split_rows: DataFrame, expected_rows: int = 0) -> DataFrame:
    """All fraud rows; negatives near 50 per positive in train, at most about 500,000 in test."""
    return undersample(split_rows, "is_fraud", "split",
                       {"train": ("ratio", TRAIN_NEGATIVES_PER_POSITIVE), "test": ("cap", TEST_NEGATIVE_CAP)},
                       SAMPLE_SEED, ROW_IDENTITY, expected_rows)


def fraud_training_sample(txns: DataFrame, expected_rows: int = 0) -> DataFrame:
    return training_sample(temporal_split(txns), expected_rows).select("transaction_id", "split", "is_fraud")


def model_inputs(features: DataFrame) -> DataFrame:
    """Label and raw model inputs; categorical coding happens inside the model pipeline."""
    return features.select(
        *[c for c in features.columns if c not in FRAUD_NUMERIC + FRAUD_BOOLEAN + ("is_fraud",)],
        F.col("is_fraud").cast("int").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FRAUD_NUMERIC],
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in FRAUD_BOOLEAN])
