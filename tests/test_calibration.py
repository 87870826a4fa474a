"""Calibration steps against the closed form of isotonic regression, and reasons of top prospects."""

import numpy as np
import pandas as pd
import pytest
from cardlens.operators.calibration import calibration_steps, check_steps


def _rising_fit(scores, targets):
    """max over starts of min over ends of the mean between them, for each distinct score."""
    values = np.unique(scores)
    n = np.array([(scores == v).sum() for v in values])
    hits = np.array([targets[scores == v].sum() for v in values])
    mean = lambda a, b: hits[a:b + 1].sum() / n[a:b + 1].sum()
    last = len(values)
    return {v: max(min(mean(a, b) for b in range(i, last)) for a in range(i + 1)) for i, v in enumerate(values)}


@pytest.mark.parametrize("rows_per_task", [1_000_000, 7])
def test_steps_are_the_closest_rising_function(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr("cardlens.operators.ordering.ROWS_PER_TASK", rows_per_task)
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"m": np.repeat(["a", "b", "falling"], 120), "s": np.round(rng.random(360), 2)})
    rate = np.where(rows["m"] == "falling", 1 - rows["s"], rows["s"])
    rows["t"] = (rng.random(360) < rate).astype("int64")
    steps = calibration_steps(spark.createDataFrame(rows), ["m"], "s", "t").cache()
    found = steps.toPandas()
    for m, part in rows.groupby("m"):
        own = found[found["m"] == m].sort_values("step")
        assert own["rows"].sum() == len(part) and own["calibrated"].is_monotonic_increasing and own["calibrated"].is_unique
        for score, value in _rising_fit(part["s"].to_numpy(), part["t"].to_numpy()).items():
            step = own[(own["min_score"] <= score) & (own["max_score"] >= score)]
            assert len(step) == 1 and abs(step["calibrated"].iloc[0] - value) < 1e-12

    others = pd.DataFrame({"m": "a", "s": [-1.0, 2.0, 2.0, *found.loc[found["m"] == "a", "min_score"]], "t": 1})
    checked = check_steps(steps, spark.createDataFrame(others), ["m"], "s", "t").where("m = 'a'").orderBy("step").toPandas()
    expected = np.ones(len(checked))
    expected[0] += 1
    expected[-1] += 2
    assert checked["test_rows"].tolist() == expected.tolist() and (checked["test_rate"] == 1).all()
