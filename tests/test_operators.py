"""Edge cases of the operators on small rows built by the tests, with hand-computed answers."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from rupeeline.functions.columns import dpd_category, instant, is_night_transaction, mask_aadhaar, mask_pan
from rupeeline.operators.history import flag_state_jumps, scd2_from_cdc, scd2_snapshot
from rupeeline.operators.joins import asof_max
from rupeeline.operators.ranking import evaluate_scores, threshold_counts
from rupeeline.operators.sampling import cohort_split
from rupeeline.plans.loans import ALLOWED_TRANSITIONS
from rupeeline.plans.transactions import transaction_features


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


TXN_SCHEMA = ("transaction_id string, customer_id string, account_id string, loan_account_id string, "
              "transaction_type string, transaction_mode string, amount double, transaction_date date, "
              "transaction_timestamp timestamp, merchant_category string, device_id string, channel string, "
              "is_fraud boolean, fraud_type string, fraud_scenario_id string, distance_from_home_km double")


def txns(spark, rows):
    """rows: (id, timestamp, amount, category, device)."""
    data = [(i, "C1", "A1", None, "P2P", "UPI", amt, ts(t).date(), ts(t), cat, dev, "APP", False, None, None, 1.0)
            for i, t, amt, cat, dev in rows]
    return spark.createDataFrame(data, TXN_SCHEMA)


def by_id(df, col):
    return {r.transaction_id: r[col] for r in df.collect()}


def test_velocity_counts_peers_and_inclusive_bound(spark):
    df = txns(spark, [("t1", "2024-01-01 10:00:00", 1.0, "A", "D"), ("t2", "2024-01-01 11:00:00", 1.0, "A", "D"),
                      ("t3", "2024-01-01 11:00:00", 1.0, "A", "D"), ("t4", "2024-01-01 12:00:01", 1.0, "A", "D")])
    assert by_id(transaction_features(df), "velocity_1hr") == {"t1": 1, "t2": 3, "t3": 3, "t4": 1}


def test_amount_ratio_baseline(spark):
    df = txns(spark, [("t1", "2024-01-01 10:00:00", 100.0, "A", "D"), ("t2", "2024-01-02 10:00:00", 300.0, "A", "D"),
                      ("t3", "2024-01-03 10:00:00", 100.0, "A", "D")])
    assert by_id(transaction_features(df), "amount_vs_30d_avg_ratio") == {"t1": 1.0, "t2": 3.0, "t3": 0.5}
    zero = txns(spark, [("z1", "2024-01-01 10:00:00", 0.0, "A", "D")])
    assert by_id(transaction_features(zero), "amount_vs_30d_avg_ratio") == {"z1": None}
    recent = txns(spark, [("r1", "2024-01-01 10:00:00.000", 5.0, "A", "D"),
                          ("r2", "2024-01-01 10:00:00.500", 7.0, "A", "D")])
    assert by_id(transaction_features(recent), "amount_vs_30d_avg_ratio")["r2"] == 1.0


def test_new_device_ties_and_null(spark):
    df = txns(spark, [("t1", "2024-01-01 10:00:00", 1.0, "A", "D"), ("t2", "2024-01-01 10:00:00", 1.0, "A", "D"),
                      ("t3", "2024-03-01 10:00:00", 1.0, "A", "D"), ("t4", "2024-03-01 10:00:00", 1.0, "A", None)])
    assert by_id(transaction_features(df), "is_new_device") == {"t1": True, "t2": True, "t3": False, "t4": False}


def test_new_category_ninety_day_edge(spark):
    df = txns(spark, [("t1", "2024-01-01 00:00:00", 1.0, "A", "D"), ("t2", "2024-03-31 00:00:00", 1.0, "A", "D"),
                      ("u1", "2024-06-01 00:00:01", 1.0, "B", "D"), ("u2", "2024-08-30 00:00:02", 1.0, "B", "D")])
    out = by_id(transaction_features(df), "is_new_merchant_category")
    assert out["t2"] is False and out["u2"] is True


def test_gap_cuts_to_whole_seconds_across_buckets(spark):
    df = txns(spark, [("t1", "2024-01-01 10:00:00.900", 1.0, "A", "D"), ("t2", "2024-01-01 10:00:01.100", 1.0, "A", "D"),
                      ("t3", "2024-12-01 10:00:01.100", 1.0, "A", "D")])
    out = by_id(transaction_features(df, bucket_days=10), "time_since_last_txn_mins")
    assert out["t1"] is None and out["t2"] == 0.02
    assert out["t3"] == round((ts("2024-12-01 10:00:01") - ts("2024-01-01 10:00:01")).total_seconds() / 60, 2)


def test_night_hours(spark):
    df = spark.createDataFrame([(ts(f"2024-01-01 {h}"),) for h in ("22:59:59", "23:00:00", "04:59:59", "05:00:00")],
                               "t timestamp")
    assert [r[0] for r in df.select(is_night_transaction("t")).collect()] == [False, True, True, False]


def test_dpd_bands(spark):
    df = spark.createDataFrame([(0,), (90,), (91,), (360,), (361,), (None,)], "d int")
    assert [r[0] for r in df.select(dpd_category("d")).collect()] == [
        "STANDARD", "SPECIAL_MENTION", "SUB_STANDARD", "DOUBTFUL_2", "LOSS", "LOSS"]


def test_equal_commit_times_give_zero_length_version(spark):
    cdc = spark.createDataFrame([("e1", "L1", ts("2024-01-01 00:00:00"), 1), ("e2", "L1", ts("2024-01-01 00:00:00"), 2),
                                 ("e2", "L1", ts("2024-01-01 00:00:00"), 2)],
                                "cdc_event_id string, loan_account_id string, commit_timestamp timestamp, sequence_number bigint")
    rows = {r.cdc_event_id: r for r in scd2_from_cdc(cdc).collect()}
    assert len(rows) == 2
    assert rows["e1"].valid_to == rows["e1"].valid_from and not rows["e1"].is_current
    assert rows["e2"].valid_to is None and rows["e2"].is_current


def test_state_jumps(spark):
    df = spark.createDataFrame([(None, "NPA"), ("CURRENT", "90_DPD"), ("CURRENT", "CLOSED"), ("CURRENT", None),
                                ("CURRENT", "30_DPD")], "before_loan_status string, after_loan_status string")
    got = [r[0] for r in df.select(flag_state_jumps(df, ALLOWED_TRANSITIONS)).collect()]
    assert got == [False, True, True, True, False]


def test_snapshot_ignores_persona_and_sees_null_change(spark):
    schema = "customer_id string, city string, persona string"
    first = spark.createDataFrame([("C1", "Pune", "PRIME"), ("C2", None, "PRIME")], schema)
    second = spark.createDataFrame([("C1", "Pune", "STRESSED"), ("C2", "Goa", "PRIME"), ("C3", "Agra", "PRIME")], schema)
    h1 = scd2_snapshot(None, first, "customer_id", ["city"], instant("2024-01-01T00:00:00Z"))
    h2 = scd2_snapshot(h1, second, "customer_id", ["city"], instant("2025-01-01T00:00:00Z"))
    versions = sorted(((r.customer_id, r.city, r.persona, r.valid_to is None) for r in h2.collect()), key=str)
    assert versions == sorted([("C1", "Pune", "PRIME", True), ("C2", "Goa", "PRIME", True),
                               ("C2", None, "PRIME", False), ("C3", "Agra", "PRIME", True)], key=str)
    again = scd2_snapshot(h2, second, "customer_id", ["city"], instant("2025-01-01T00:00:00Z"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, h2.collect()), key=str)


def test_asof_max_takes_the_maximum_up_to_the_date(spark):
    left = spark.createDataFrame([("L1", date(2024, 3, 1))], "loan_account_id string, due_date date")
    right = spark.createDataFrame([("L1", date(2024, 1, 1), 3), ("L1", date(2024, 3, 1), 1), ("L1", date(2024, 3, 2), 5)],
                                  "loan_account_id string, nach_debit_date date, consecutive_bounce_count int")
    out = asof_max(left, right, "loan_account_id", "due_date", "nach_debit_date", "consecutive_bounce_count", "b")
    assert [r.b for r in out.collect()] == [3]


def test_ranking_metrics_small_case(spark):
    df = spark.createDataFrame([(0.1, False), (0.4, False), (0.35, True), (0.8, True)], "s double, y boolean")
    m = evaluate_scores(df, "s", "y").first()
    assert abs(m.roc_auc - 0.75) < 1e-12 and abs(m.ks - 0.5) < 1e-12 and abs(m.average_precision - 0.8333333) < 1e-6


def test_threshold_counts_monotone_across_buckets(spark):
    df = spark.range(2000).select((F.col("id") % 97).cast("double").alias("s"), (F.col("id") % 7 == 0).alias("y"))
    rows = sorted(threshold_counts(df, "s", "y", buckets=8).collect(), key=lambda r: r.threshold)
    assert rows[0].tp == rows[0].P and rows[0].fp == rows[0].N
    assert all(a.tp >= b.tp and a.fp >= b.fp for a, b in zip(rows, rows[1:]))


def test_cohort_split_positions(spark):
    df = spark.createDataFrame([(f"L{i:02d}", date(2024, 1, 1 + i % 3)) for i in range(10)], "k string, d date")
    splits = {r.k: r.split for r in cohort_split(df, "k", "d").collect()}
    assert sum(v == "train" for v in splits.values()) == 7 and sum(v == "val" for v in splits.values()) == 1


def test_masks(spark):
    df = spark.createDataFrame([("ABCDE1234F", None), (None, "1234"), ("ABC", "9")], "pan string, aad string")
    got = [tuple(r) for r in df.select(mask_pan("pan"), mask_aadhaar("aad")).collect()]
    assert got == [("XXXXXX234F", "XXXX"), (None, "XXXX"), ("XXXXXX", "XXXX")]
    auth = [tuple(r) for r in df.select(mask_pan("pan", True), mask_aadhaar("aad", True)).collect()]
    assert auth == [("ABCDE1234F", None), (None, "1234"), ("ABC", "9")]
