"""Threshold curves and ranking metrics without a single-task global sort.

A cumulative count over a global order normally needs one window with no
partition, i.e. one task.  Here distinct scores are first aggregated
(partial aggregation collapses repeated scores), then assigned to one of a
few dozen quantile buckets; counts accumulate inside each bucket in parallel
and a tiny per-bucket offset table (one row per bucket) supplies the counts
of all higher buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _quantile_bucket(per: DataFrame, value: str, group: list[str], buckets: int) -> DataFrame:
    """Bucket index of each distinct value by approximate quantiles of the distinct values."""
    probs = [i / buckets for i in range(1, buckets)]
    splits = per.groupBy(*group).agg(F.percentile_approx(value, probs, 10_000).alias("_splits")) if group \
        else per.agg(F.percentile_approx(value, probs, 10_000).alias("_splits"))
    joined = per.join(splits, group, "left") if group else per.crossJoin(splits)
    idx = F.size(F.filter(F.col("_splits"), lambda s: s < F.col(value)))
    return joined.withColumn("_bucket", idx).drop("_splits")


def threshold_counts(df: DataFrame, score: str, label: str, group: list[str] | None = None,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per distinct score ``t``: positives and negatives at ``t`` and with score ``>= t``.

    Rows with a NULL score or label are ignored.  Output columns: the group
    columns, ``threshold``, ``pos``, ``neg``, ``tp``, ``fp``, ``P``, ``N``.
    """
    group = list(group or [])
    rows = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    y = F.col(label).cast("boolean")
    per = rows.groupBy(*group, F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))
    per = _quantile_bucket(per, "threshold", group, buckets)
    totals = per.groupBy(*group, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = Window.partitionBy(*group).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*group)
    offsets = totals.select(*group, "_bucket",
                            F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_on"),
                            F.sum("_bp").over(everything).alias("P"),
                            F.sum("_bn").over(everything).alias("N"))
    within = Window.partitionBy(*group, "_bucket").orderBy(F.col("threshold").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per.join(offsets, [*group, "_bucket"])
            .select(*group, "threshold", "pos", "neg",
                    (F.sum("pos").over(within) + F.col("_op")).cast("bigint").alias("tp"),
                    (F.sum("neg").over(within) + F.col("_on")).cast("bigint").alias("fp"),
                    F.col("P").cast("bigint").alias("P"), F.col("N").cast("bigint").alias("N")))


def threshold_curve(df: DataFrame, score: str, label: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Precision, recall and false-positive rate with the score used as a threshold."""
    c = threshold_counts(df, score, label, buckets=buckets)
    return c.select("threshold", "tp", "fp",
                    F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
                    F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("recall"),
                    F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"))


def ranking_metrics(counts: DataFrame, group: list[str] | None = None) -> DataFrame:
    """ROC AUC (trapezoids, ties as one point), one-sided KS and average precision.

    Each threshold contributes independently given its cumulative counts, so
    all three are plain aggregates.  NULL when there are no positives or no
    negatives.
    """
    group = list(group or [])
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    div = F.try_divide
    trapezoid = div(neg, N) * div(2 * tp - pos, 2 * P)
    gap = div(tp, P) - div(fp, N)
    ap_term = div(pos, P) * div(tp, tp + fp)
    valid = (F.first("P") > 0) & (F.first("N") > 0)
    agg = [
        (F.first("P") + F.first("N")).cast("bigint").alias("rows"),
        F.first("P").cast("bigint").alias("positives"),
        F.when(valid, F.sum(trapezoid)).alias("roc_auc"),
        F.when(valid, F.greatest(F.max(gap), F.lit(0.0))).alias("ks"),
        F.when(valid, F.sum(ap_term)).alias("average_precision"),
    ]
    return counts.groupBy(*group).agg(*agg) if group else counts.agg(*agg)


def evaluate_scores(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: rows, positives, ROC AUC, KS and average precision of a score."""
    out = ranking_metrics(threshold_counts(df, score, label))
    # With no scored rows the aggregate above has no input; report zeros.
    return out.select(F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                      "roc_auc", "ks", "average_precision")


def stack_columns(df: DataFrame, columns: list[str], keep: list[str], name: str = "signal",
                  value: str = "value") -> DataFrame:
    """Long form: one row per input row and listed column (a JVM-side unpivot)."""
    entries = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_e")).select(*keep, f"_e.{name}", f"_e.{value}")


def date_cut_exact(df: DataFrame, date_col: str, q_num: int = 85, q_den: int = 100) -> DataFrame:
    """One row: the smallest date ``c`` with at least ``q`` of the non-NULL dates ``<= c``.

    Per-date counts (one row per calendar day) are accumulated in date order;
    the share is compared in integers so no rounding enters.
    """
    per = df.filter(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("_d")).count()
    w = Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    cum = per.select("_d", F.sum("count").over(w).alias("_cum"), F.sum("count").over(total).alias("_n"))
    return cum.filter(F.col("_cum") * q_den >= F.col("_n") * q_num).agg(F.min("_d").alias("cut_date"))


def date_cut_approx(df: DataFrame, date_col: str, q: float = 0.85, accuracy: int = 10_000) -> DataFrame:
    """One row: an approximate ``q`` quantile of the dates (as epoch seconds) and the row count."""
    secs = F.unix_date(F.col(date_col)).cast("long") * F.lit(86_400)
    return (df.filter(F.col(date_col).isNotNull())
            .agg(F.percentile_approx(secs, q, accuracy).alias("_s"), F.count(F.lit(1)).alias("rows"))
            .select(F.date_from_unix_date((F.col("_s") / 86_400).cast("int")).alias("cut_date"), "rows"))


def assign_split(df: DataFrame, date_col: str, cut: DataFrame, name: str = "split") -> DataFrame:
    """``train`` on or before the cut date, ``test`` after it, NULL without a date.

    ``cut`` is a one-row aggregate, so broadcasting it is bounded.
    """
    d = F.col(date_col)
    return (df.crossJoin(F.broadcast(cut.select(F.col("cut_date").alias("_cut"))))
            .withColumn(name, F.when(d.isNull(), F.lit(None).cast("string"))
                        .when(d <= F.col("_cut"), "train").otherwise("test"))
            .drop("_cut"))
