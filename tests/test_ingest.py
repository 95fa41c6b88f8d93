"""Ingestion of a landing tree with shared and nested folders, and of numbered files, on small made-up files."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rupeeline.jobs.ingest import ingest_shared_folders
from rupeeline.plans.schemas import landing_schema
from rupeeline.plans.staging import stg_kyc_profiles
from rupeeline.sources.tables import table_row_counts
from rupeeline.streaming.ingest import ingest_by_glob, ingest_by_path, read_bronze


def _file(path, **columns):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(columns), path)


def _counts(df):
    return {r.table_name: (r.row_count, r.rescued_rows) for r in df.collect()}


def test_files_reach_their_own_tables_and_later_ones_follow(spark, tmp_path):
    root, base = str(tmp_path), "customers/customers_20240102_030405_00"
    assert _counts_of_empty(spark, f"{root}/none") == {}
    _file(f"{root}/{base}1.parquet", customer_id=["a", "b", "b"])
    _file(f"{root}/{base}1_kyc.parquet", customer_id=["a"], kyc_status=["DONE"])
    _file(f"{root}/{base}1_credit.parquet", customer_id=["a", "b"], cibil_score=[700, None])
    _file(f"{root}/cdc/loan_status/2024-01/x.parquet", loan_account_id=["L"])
    _file(f"{root}/customers/readme_20240102.parquet", note=["no route"])
    first = {"customers": (3, 0), "kyc_profiles": (1, 0), "credit_profiles": (2, 0), "cdc_loan_status": (1, 0)}
    assert _counts(ingest_shared_folders(spark, root)) == first == _counts(ingest_shared_folders(spark, root))
    _file(f"{root}/cdc/loan_status/2024-02/deeper/x.parquet", loan_account_id=["M", "N"])
    _file(f"{root}/cdc/customer_updates/2024-02/y.parquet", customer_id=["a"])
    _file(f"{root}/{base}2_credit.parquet", customer_id=["c"], cibil_score=["abc"])  # text where a number belongs
    assert _counts(ingest_shared_folders(spark, root)) == first | {
        "cdc_loan_status": (3, 0), "cdc_customer_updates": (1, 0), "credit_profiles": (3, 1)}


def _counts_of_empty(spark, root):
    os.makedirs(root)
    return _counts(ingest_shared_folders(spark, root))


def test_a_file_with_two_routes_is_refused(spark, tmp_path):
    _file(f"{tmp_path}/in/a.parquet", x=[1])
    with pytest.raises(Exception, match="fits the routes of one, two"):
        ingest_by_path(spark, f"{tmp_path}/in", {"one": r"a\.parquet", "two": r"[ab]\.parquet"}, dict.fromkeys(["one", "two"], f"{tmp_path}/out"), f"{tmp_path}/state")


def test_numbered_files_and_row_counts(spark, tmp_path):
    src = f"{tmp_path}/landing"
    for name, rows in (("loans", 1), ("loans_20240101_001", 2), ("loans_20240101_001_notes", 4), ("loans_old", 8)):
        _file(f"{src}/{name}.parquet", x=list(range(rows)))
    found = ingest_by_glob(spark, src, {"loans": "{loans,loans_[0-9]*[0-9]}.parquet"}, {"loans": f"{tmp_path}/bronze"}, {"loans": f"{tmp_path}/state"})
    assert [tuple(r) for r in table_row_counts(found | {"again": read_bronze(spark, f"{tmp_path}/bronze")}).collect()] == [("loans", 3), ("again", 3)]


def test_a_table_may_be_a_folder_of_files(spark, tmp_path):
    src, places = f"{tmp_path}/landing", ({"loans": f"{tmp_path}/bronze"}, {"loans": f"{tmp_path}/state"})
    rows = lambda: ingest_by_glob(spark, src, {"loans": "{loans,loans_[0-9]*[0-9]}.parquet"}, *places)["loans"].count()
    spark.range(5).repartition(2).write.parquet(f"{src}/loans.parquet")
    assert rows() == 5 == rows()
    _file(f"{src}/loans.parquet/part-later.parquet", id=[5, 6])
    _file(f"{src}/loans_20240101_001.parquet", id=[7])
    _file(f"{src}/others.parquet/part-0.parquet", id=[8])
    assert rows() == 8


def test_kyc_files_are_staged_to_their_declared_types(spark):
    """A delivery with every value as text, in another order and with a column that isn't declared."""
    declared = landing_schema("kyc_profiles")
    texts = {"boolean": "true", "date": "2024-02-29", "timestamp": "2024-02-29 10:00:00", "int": "7", "double": "7.5", "string": "x"}
    row = {f.name: texts[f.dataType.simpleString()] for f in reversed(declared.fields)} | {"undeclared": "y"}
    staged = stg_kyc_profiles(spark.createDataFrame([row]))
    assert [(f.name, f.dataType) for f in staged.schema] == [(f.name, f.dataType) for f in declared]
    assert None not in staged.first()
