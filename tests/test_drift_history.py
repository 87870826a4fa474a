"""Daily drift reports, the baseline summary and the capture log over the stored tables."""

import datetime as dt

import numpy as np

from cardlens.plans import monitoring
from cardlens.plans.monitoring import _daily_windows


def test_daily_windows_take_the_newest_before_each_analysis(spark, monkeypatch):
    monkeypatch.setattr(monitoring, "WINDOW", 3)
    times = ["06-01 01:59", "06-01 02:00", "06-01 03:00", "06-02 01:00", "06-02 01:00", "06-05 10:00", "06-05 11:00"]
    rows = [(i, dt.datetime.strptime(f"2026-{t}", "%Y-%m-%d %H:%M")) for i, t in enumerate(times)]
    found = _daily_windows(spark.createDataFrame(rows, "capture_id bigint, received_at timestamp")).collect()
    got: dict = {}
    for r in found:
        got.setdefault(r.analysed_at.strftime("%m-%d %H:%M"), set()).add(r.capture_id)
    assert got == {"06-01 02:00": {0}, "06-02 02:00": {2, 3, 4}, "06-06 02:00": {4, 5, 6}}


def test_last_daily_report_equals_the_analysis_of_all_captures(spark, sf001):
    reports = monitoring.drift_history(spark, sf001).orderBy("position").collect()
    assert [r.position for r in reports] == list(range(1, len(reports) + 1))
    assert all(a.analysed_at > b.analysed_at for a, b in zip(reports, reports[1:]))
    now, last = monitoring.dataset_drift(spark, sf001).first(), reports[0]
    assert (last.drifted_features, last.baseline_rows, last.current_rows) == (now.drifted_features, now.baseline_rows, 500)
    assert all(abs(last.drift_scores[f] - v) < 1e-9 for f, v in now.drift_scores.items())
    assert monitoring.drift_report(spark, sf001, last.analysed_at).first().drift_scores == last.drift_scores


def test_baseline_summary_matches_pandas(spark, sf001):
    stored = monitoring.snapshot_baseline(spark, sf001, model_version="3").toPandas()
    rows = monitoring.baseline_feature_summary(spark, sf001).collect()
    # The summary describes the baseline that is stored and takes no new one.
    assert {r.model_version for r in rows} == {"3"}
    assert len(rows) == 16 and [r.position for r in rows] == list(range(1, 17))
    for r in rows:
        values = stored[r.feature].astype(float)
        assert r.samples == len(stored) and r.missing == values.isna().sum()
        assert np.allclose([r.mean, r.std, r.min, r.max], [values.mean(), values.std(), values.min(), values.max()])


def test_capture_log_columns(spark, sf001, duck):
    got = {r.feature: tuple(r)[1:] for r in monitoring.append_captures(spark, sf001).collect()}
    want = duck.execute("""
        WITH e AS (SELECT CAST(received_at AS DATE) AS day, unnest(map_entries(features)) AS kv FROM prediction_captures)
        SELECT kv.key, min(day), count(DISTINCT day), (SELECT count(*) FROM prediction_captures),
               count(*) FILTER (WHERE kv.value IS NOT NULL AND NOT isnan(kv.value)) FROM e GROUP BY kv.key""").fetchall()
    assert got == {r[0]: tuple(r[1:]) for r in want}
