"""Shared fixtures: one local Spark session and the test tables folder.

The folder that holds sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from cardlens.session import build_session
    scratch = tempfile.mkdtemp(prefix="cardlens-tests-")
    session = build_session("local[4]", "cardlens-tests", 8, {"spark.checkpoint.dir": os.path.join(scratch, "ckpt")})
    session.conf.set("cardlens.workspace", os.path.join(scratch, "workspace"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    import duckdb
    con = duckdb.connect()
    for name in ["customer_features", "model_scores", "customer_master", "request_log", "prediction_captures",
                 "metric_samples", "model_stage_events", "scoring_requests"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    return con
