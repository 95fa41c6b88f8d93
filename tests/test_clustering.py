"""Layout of rewritten tables: filters on either key skip most files, also beside a very busy customer."""

from __future__ import annotations

from rupeeline.jobs.loans import transactions_two_way_layout
from rupeeline.sources.clustering import cluster_table, cluster_table_evenly, file_ranges
from rupeeline.sources.tables import read_landing, read_table
from rupeeline.session import table_path


def _files_read(files, name: str, values) -> float:
    first, last = f"first_{name}", f"last_{name}"
    return sum(sum(f[first] is not None and f[first] <= v <= f[last] for f in files) for v in values) / len(values)


def test_either_filter_skips_most_files(spark, root):
    txns = read_landing(spark, root, "transactions")
    files = transactions_two_way_layout(spark, root).collect()
    assert sum(f.rows for f in files) == txns.count() and max(f.rows for f in files) <= 2 * txns.count() / 64
    for name, column in (("customer", "customer_id"), ("date", "transaction_date")):
        assert _files_read(files, name, [r[0] for r in txns.select(column).distinct().collect()]) <= 20
    copy = read_table(spark, "transactions", root, path=table_path(spark, root, "transactions_two_way"))
    assert copy.exceptAll(txns).isEmpty() and txns.exceptAll(copy).isEmpty()


def test_a_key_with_a_third_of_the_rows_and_nulls(spark, tmp_path):
    rows = spark.range(6000).selectExpr("if(id % 3 = 0, 'busy', if(id % 50 = 1, null, concat('c', id % 97))) k", "cast(pmod(hash(id), 500) as int) d", "id")
    files = file_ranges(cluster_table_evenly(rows, ["k", "d"], str(tmp_path), 16), {"k": "k", "d": "d"}).collect()
    assert sum(f.rows for f in files) == 6000 and max(f.rows for f in files) <= 2 * 6000 / 16
    assert _files_read(files, "d", range(500)) <= 8 and _files_read(files, "k", [f"c{i}" for i in range(97)]) <= 8


def test_files_are_small_enough_to_be_sorted_by_one_task(spark, tmp_path):
    """Spark estimates a filtered table as large as the whole one: 400 MB here."""
    few = spark.range(50_000_000).where("id % 500000 = 0")
    files = file_ranges(cluster_table(few, ["id"], str(tmp_path)), {"id": "id"}).orderBy("first_id").collect()
    assert len(files) == 3 and sum(f.rows for f in files) == 100
    assert all(a.last_id < b.first_id for a, b in zip(files, files[1:]))
