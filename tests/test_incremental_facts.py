"""Daily updates of the transaction facts: late rows, repeats, batches run again, and what stays untouched."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from rupeeline.operators.windows import BUCKET, CORE, with_history
from rupeeline.plans.staging import stg_transactions
from rupeeline.plans.transactions import add_transactions, transaction_features
from rupeeline.sources.monthly import MonthlyTable, read_monthly
from rupeeline.sources.tables import read_landing


def _transactions(spark, root):
    """Made-up transactions of four customers over 14 months, some arriving weeks late, some repeated."""
    draw, start = random.Random(3), datetime(2023, 11, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(400):
        at = start + timedelta(days=draw.choice([draw.randint(0, 420), 300]), seconds=draw.choice([0, draw.randint(0, 86_399)]))
        late = timedelta(days=draw.choice([0] * 9 + [70, 200]))
        rows.append((f"T{i}", draw.choice("ABCD"), at, float(draw.randint(1, 50)), draw.choice(["d1", "d2", "d3", None]), draw.choice(["x", "y", None]), at + late))
    rows += rows[:20]
    made = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_timestamp timestamp, amount double, device_id string, "
                                       "merchant_category string, created_at timestamp").withColumn("transaction_date", F.to_date("transaction_timestamp"))
    return stg_transactions(read_landing(spark, root, "transactions").limit(0).unionByName(made, allowMissingColumns=True)), made


def test_updates_in_any_batches_equal_one_build(spark, root, tmp_path):
    rows, made = _transactions(spark, root)
    keys = made.select("transaction_id", "created_at").distinct()
    whole = transaction_features(rows)
    for number, cuts in enumerate([["2024-06-01", "2024-06-02", "2024-12-01"], ["2024-03-15"]]):
        table = MonthlyTable(f"{tmp_path}/{number}")
        edges = ["2000-01-01", *cuts, "2100-01-01"]
        for low, high in zip(edges, edges[1:]):
            batch = rows.join(keys.where(f"created_at >= '{low}' and created_at < '{high}'").select("transaction_id"), "transaction_id", "left_semi")
            table = add_transactions(table, high, batch)
            assert add_transactions(table, high, batch) == table == add_transactions(table, "empty", batch.limit(0))
        table = read_monthly(spark, table.base)  # as a later session finds it
        got = table.read(spark)
        assert got.columns == whole.columns and got.count() == 420
        assert got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()


def test_an_update_rewrites_only_the_months_it_touches(spark, root, tmp_path):
    rows, _ = _transactions(spark, root)
    first = add_transactions(MonthlyTable(str(tmp_path)), "first", rows.where("transaction_timestamp < '2024-12-05'"))
    second = add_transactions(first, "second", rows.where("transaction_timestamp >= '2024-12-05'"))
    same = [m for m in first.months() if first.folders["rows"][m] == second.folders["rows"][m]]
    assert same == first.months()[:-1] and first.months()[-1] == 202412
    assert first.read(spark).count() + rows.where("transaction_timestamp >= '2024-12-05'").count() == second.read(spark).count()


def test_many_rows_are_spread_over_more_tasks(spark, root):
    rows, _ = _transactions(spark, root)
    few, many = transaction_features(rows), transaction_features(rows, expected_rows=2_000_000)
    assert many.rdd.getNumPartitions() == 40
    assert transaction_features(rows, expected_rows=250_000).rdd.getNumPartitions() == 5
    assert many.exceptAll(few).isEmpty() and few.exceptAll(many).isEmpty()


def test_only_busy_customers_are_dealt_into_days(spark, root):
    """One of the made-up customers has more rows than one group may hold; the others need no rows twice."""
    rows, made = _transactions(spark, root)
    sizes = sorted(r["count"] for r in made.groupBy("customer_id").count().collect())
    days = with_history(made.withColumn("_t", F.unix_micros("transaction_timestamp")), "customer_id", "_t", "amount", ["device_id"],
                        86_400_000_000, 30, whole_up_to=sizes[-2])
    groups = days.groupBy("customer_id").agg(F.count_distinct(BUCKET).alias("buckets"), F.count_if(CORE).alias("own"), F.count("*").alias("all")).collect()
    assert sorted(r.own for r in groups) == sizes
    assert all((r.buckets == 1 and r.all == r.own) == (r.own < sizes[-1]) for r in groups)
    dealt, mixed = transaction_features(rows), transaction_features(rows, expected_rows=420, customer_rows=sizes[-2])
    assert mixed.exceptAll(dealt).isEmpty() and dealt.exceptAll(mixed).isEmpty()
