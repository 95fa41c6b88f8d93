"""Transaction jobs against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from rupeeline.jobs import transactions as jobs
from rupeeline.jobs import transactions_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = [
    ("fct_transactions", sql.FCT_TRANSACTIONS_SQL),
    ("fct_transactions_incremental", sql.FCT_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, root, odd_root, name, query, which):
    data = root if which == "sf0.01" else odd_root
    assert_same_rows(getattr(jobs, name)(spark, data), duck(data), query)


def test_small_buckets_agree(spark, root):
    """One-day buckets give the same rows as ten-day ones."""
    from rupeeline.plans.staging import stg_transactions
    from rupeeline.plans.transactions import transaction_features
    from rupeeline.sources.tables import read_landing
    txns = stg_transactions(read_landing(spark, root, "transactions"))
    wide = transaction_features(txns, bucket_days=10)
    narrow = transaction_features(txns, bucket_days=1)
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0
