"""Published tables: readers survive later writers, and hand-computed cases of features and rules."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import functions as F

from rupeeline.operators.windows import BUCKET, CORE, COUNT, SUM, with_history
from rupeeline.plans import quality
from rupeeline.plans.transactions import transaction_features
from rupeeline.sources.tables import published, read_table, write_table
from rupeeline.streaming.ingest import rescue_drift


def test_reader_survives_a_second_writer(spark):
    first = write_table(spark.range(1), "numbers", "/made/up/root")
    second = write_table(spark.range(50), "numbers", "/made/up/root")
    assert first.count() == 1 and second.count() == 50
    assert read_table(spark, "numbers", "/made/up/root").count() == 50
    assert read_table(spark, "never_written", "/made/up/root") is None


def _transactions(spark, rows):
    """Made-up transactions of one customer: (id, time, amount, category)."""
    kinds = {"is_fraud": "boolean", "distance_from_home_km": "double"}
    other = ("account_id", "loan_account_id", "transaction_type", "transaction_mode", "device_id", "channel", "is_fraud",
             "fraud_type", "fraud_scenario_id", "distance_from_home_km")
    df = spark.createDataFrame([(i, "C", t, float(a), c) for i, t, a, c in rows],
                               "transaction_id string, customer_id string, transaction_timestamp timestamp, amount double, merchant_category string")
    return df.withColumn("transaction_date", F.to_date("transaction_timestamp")).withColumns(
        {c: F.lit(None).cast(kinds.get(c, "string")) for c in other})


def test_mean_amount_keeps_its_precision(spark):
    at = lambda s: datetime(2024, 3, 1, 0, 0, s, tzinfo=timezone.utc)
    rows = [("a", at(0), 1, "x"), ("b", at(2), 1, "x"), ("c", at(4), 2, "x"), ("d", at(6), 130_000, "x")]
    got = {r.transaction_id: r.amount_vs_30d_avg_ratio for r in transaction_features(_transactions(spark, rows)).collect()}
    assert got["d"] == 97500.0


def test_category_stays_new_just_after_a_bucket_edge(spark):
    edge = 60 * 86_400 * 329  # midnight, where two buckets meet, in seconds
    at = lambda s: datetime.fromtimestamp(edge + s, timezone.utc)
    rows = [("a", at(-0.25), 1, "x"), ("b", at(0.25), 1, "x"), ("c", at(5), 1, "x")]
    got = {r.transaction_id: r.is_new_merchant_category for r in transaction_features(_transactions(spark, rows)).collect()}
    assert got == {"a": True, "b": True, "c": False}


def test_history_stands_for_the_buckets_between(spark):
    df = spark.createDataFrame([("k", t, 1.0, "d") for t in (5, 95, 205, 510)], "k string, t long, v double, d string")
    rows = with_history(df, "k", "t", "v", ["d"], 100, 5).where(F.col(BUCKET) == 5).collect()
    assert [r.t for r in rows if r[CORE]] == [510]
    assert sorted((r.t, r.d, r[SUM], r[COUNT]) for r in rows if not r[CORE] and r.d and r[COUNT]) == [(5, "d", 1, 1), (95, "d", 1, 1)]
    assert [(r.t, r[SUM], r[COUNT]) for r in rows if not r[CORE] and r.d is None] == [(205, 1, 1)]


def test_rules_quote_values_in_full(spark):
    home = spark.createDataFrame([("L1", 0.9000001), ("L2", 0.9), ("L3", None)], "loan_account_id string, ltv_ratio double").withColumn(
        "created_at", F.current_timestamp())
    assert [r.violation_details for r in quality.ltv_breach(home).collect()] == ["ltv_ratio 0.9000001 exceeds 0.90"]
    txns = spark.createDataFrame([("T1", -0.004), ("T2", 0.0), ("T3", -100.0), ("T4", 1.0)], "transaction_id string, amount double").withColumn(
        "created_at", F.current_timestamp())
    assert sorted(r.violation_details for r in quality.negative_amount(txns).collect()) == [
        "amount -0.004 is zero or negative", "amount -100 is zero or negative", "amount 0 is zero or negative"]


def test_branch_code_may_end_in_a_line_feed_only(spark):
    codes = ["ABCD0123456", "ABCD0123456\n", "ABCD0123456\r", "abcd0123456"]
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(codes)], "disbursement_id string, beneficiary_ifsc string")
    bad = quality.invalid_ifsc(df.withColumn("created_at", F.current_timestamp()))
    assert sorted(r.record_id for r in bad.collect()) == ["2", "3"]


def test_rescue_keeps_what_a_cast_would_lose(spark):
    wanted = spark.createDataFrame([], "a int, b int").schema
    df = spark.createDataFrame([(1.5, [1]), (2.0, None)], "a double, b array<int>")
    got = rescue_drift(df, wanted).collect()
    assert (got[0].a, got[0].b, got[0]._rescued_data) == (None, None, '{"a":"1.5","b":"[1]"}')
    assert (got[1].a, got[1]._rescued_data) == (2, None)


def test_many_writers_publish_one_table_at_once(spark):
    with ThreadPoolExecutor(8) as pool:
        written = list(pool.map(lambda i: write_table(spark.range(i), "busy", "/made/up/root").count(), range(1, 41)))
    assert written == list(range(1, 41))
    assert read_table(spark, "busy", "/made/up/root").count() in written


def test_a_published_table_is_rebuilt_only_after_new_files(spark, tmp_path):
    root, built = str(tmp_path), []

    def publish(session, folder):
        built.append(1)
        return write_table(session.read.parquet(f"{folder}/rows.parquet"), "copied", folder)

    spark.range(3).write.parquet(f"{root}/rows.parquet")
    counts = [published(spark, root, "copied", ["rows"], publish).count() for _ in range(2)]
    spark.range(2).write.mode("append").parquet(f"{root}/rows.parquet")
    assert counts + [published(spark, root, "copied", ["rows"], publish).count()] == [3, 3, 5] and len(built) == 2
