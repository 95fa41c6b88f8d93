"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from rupeeline.session import build_local_session
    warehouse = tempfile.mkdtemp(prefix="rupeeline-tests-")
    session = build_local_session(app_name="rupeeline-tests", cores=4, shuffle_partitions=4,
                                  extra={"spark.sql.warehouse.dir": warehouse,
                                         "spark.checkpoint.dir": os.path.join(warehouse, "_checkpoints")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(DATA_DIR, "odd")
