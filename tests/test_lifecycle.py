"""Registry as-of join across a rollback, current stages, and the retraining decision rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlens.operators import models as ml
from cardlens.operators import telemetry as tm
from cardlens.plans.evaluation import latest_stages
from cardlens.plans.monitoring import retrain_decision_from

T0 = dt.datetime(2024, 1, 1)
EVENTS = [(1, "m", "1", "Production", T0), (2, "m", "2", "Production", T0 + dt.timedelta(days=10)),
          (3, "m", "1", "Archived", T0 + dt.timedelta(days=10)), (4, "m", "3", "Production", T0 + dt.timedelta(days=20)),
          (5, "m", "2", "Archived", T0 + dt.timedelta(days=20)), (6, "m", "2", "Production", T0 + dt.timedelta(days=25)),
          (7, "m", "3", "Archived", T0 + dt.timedelta(days=25))]
SCHEMA = "event_id bigint, model_name string, version string, stage string, changed_at timestamp"


def test_asof_stage_follows_promotions_and_rollback(spark):
    events = spark.createDataFrame(EVENTS, SCHEMA).where("stage = 'Production'")
    times = [T0 - dt.timedelta(hours=1), T0 + dt.timedelta(days=5), T0 + dt.timedelta(days=10),
             T0 + dt.timedelta(days=22), T0 + dt.timedelta(days=40)]
    req = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "request_id bigint, ts timestamp")
    got = {r.request_id: r.serving_version for r in tm.asof_stage(events, req).collect()}
    assert got == {0: None, 1: "1", 2: "2", 3: "3", 4: "2"}


def test_current_stage_after_rollback(spark):
    st = {r.version: r.current_stage for r in latest_stages(spark.createDataFrame(EVENTS, SCHEMA)).collect()}
    assert st == {"1": "Archived", "2": "Production", "3": "Archived"}


def test_retrain_decision_rules():
    ok = {"status": "ok", "drift_share": 0.1, "drift_detected": False}
    assert retrain_decision_from(ok) == (True, "share_over_threshold")
    assert retrain_decision_from(dict(ok, drift_share=0.05)) == (False, "no_drift")
    assert retrain_decision_from(dict(ok, drift_detected=True, drift_share=0.5)) == (True, "drift_detected")
    assert retrain_decision_from(ok, force=True, dry_run=True) == (False, "dry_run")
    assert retrain_decision_from(dict(ok, drift_share=0.0), force=True) == (True, "forced")
    assert retrain_decision_from({"status": "not_ready", "drift_share": None, "drift_detected": None}) == \
        (False, "not_ready")


@pytest.fixture
def small_champion(monkeypatch):
    monkeypatch.setattr(ml, "CHAMPION", ml.BoostParams(max_rounds=6, depth=2, learning_rate=0.3, min_rows_per_leaf=5, patience=2))
