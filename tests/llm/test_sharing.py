"""Steps that are settled leave no shuffle files on the disks."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from rupeeline.llm.sharing import REMOVE_SHUFFLES, settled


def test_settled_removes_its_shuffle_files(spark):
    disk = Path(spark.conf.get("spark.local.dir", "/tmp"))
    files = lambda: set(disk.glob("blockmgr-*/*/shuffle_*.data"))
    rows, before = spark.range(10_000).withColumn("x", F.col("id") * 2).repartition(7, "id"), files()
    kept = settled(rows)
    for _ in range(50):  # Spark removes them in the background
        if not (left := files() - before):
            break
        time.sleep(0.1)
    assert not left and kept.count() == rows.count() == 10_000
    assert spark.conf.get(REMOVE_SHUFFLES) == "false"
