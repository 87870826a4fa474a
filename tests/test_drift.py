"""Drift tests: a table against itself, a shifted copy, and brute-force statistics on small rows."""

import numpy as np
import pandas as pd

from cardlens.operators import drift as dr


def _frames(spark, shift=0.0, n=400, seed=1):
    rng = np.random.default_rng(seed)
    base = pd.DataFrame({"x": rng.normal(size=n), "c": rng.integers(0, 3, n).astype(float),
                         "b": rng.integers(0, 2, n).astype(float)})
    cur = pd.DataFrame({"x": rng.normal(size=n) + shift, "c": rng.integers(0, 3, n).astype(float),
                        "b": rng.integers(0, 2, n).astype(float)})
    cur.loc[0, "x"] = np.nan
    return spark.createDataFrame(base), spark.createDataFrame(cur), base, cur


def test_table_against_itself_has_no_drift(spark):
    b, _, _, _ = _frames(spark)
    per = dr.choose_test(dr.all_tests(b, b, ["x", "c", "b"]))
    summary = dr.dataset_summary(per).first()
    assert summary.drift_share == 0.0 and summary.drifted_count == 0


def test_shift_is_detected_and_ks_matches_brute_force(spark):
    b, c, base, cur = _frames(spark, shift=1.0)
    tests = {r.feature: r for r in dr.all_tests(b, c, ["x", "c", "b"]).collect()}
    xb, xc = base["x"].dropna().to_numpy(), cur["x"].dropna().to_numpy()
    grid = np.union1d(xb, xc)
    d = max(abs((xb <= v).mean() - (xc <= v).mean()) for v in grid)
    assert abs(tests["x"].statistic - d) < 1e-12
    assert tests["x"].n_current == len(xc)
    fb = np.array([(xb <= v).mean() for v in grid])
    fc = np.array([(xc <= v).mean() for v in grid])
    w = float((np.abs(fb - fc)[:-1] * np.diff(grid)).sum()) / max(xb.std(), 0.001)
    assert abs(tests["x"].wasserstein - w) < 1e-9
    per = dr.choose_test(dr.all_tests(b, c, ["x", "c", "b"]))
    verdict = {r.feature: r for r in per.collect()}
    assert verdict["x"].test == "ks" and verdict["x"].drift
    assert verdict["c"].test == "chi_square" and verdict["b"].test == "z"


def test_chi_square_and_jensen_shannon_by_hand(spark):
    base = pd.DataFrame({"c": [0.0] * 50 + [1.0] * 30 + [2.0] * 20})
    cur = pd.DataFrame({"c": [0.0] * 20 + [1.0] * 30 + [2.0] * 50})
    r = dr.all_tests(spark.createDataFrame(base), spark.createDataFrame(cur), ["c"]).first()
    exp = np.array([50, 30, 20]) / 100 * 100
    obs = np.array([20, 30, 50])
    assert abs(r.chi_statistic - ((obs - exp) ** 2 / exp).sum()) < 1e-9 and r.dof == 2
    p, q = np.array([.5, .3, .2]), np.array([.2, .3, .5])
    m = (p + q) / 2
    js = np.sqrt(0.5 * (p * np.log(p / m)).sum() + 0.5 * (q * np.log(q / m)).sum())
    assert abs(r.js_distance - js) < 1e-12
    assert abs(r.chi_p_value - np.exp(-r.chi_statistic / 2)) < 1e-9


def _brute_force(base, cur):
    grid = np.union1d(base, cur)
    fb, fc = (np.array([(side <= v).mean() for v in grid]) for side in (base, cur))
    return np.abs(fb - fc).max(), float((np.abs(fb - fc)[:-1] * np.diff(grid)).sum()) / max(base.std(), 0.001)


def test_groups_are_compared_with_one_sorted_baseline(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = np.round(rng.normal(size=300), 1)
    groups = {"wide": np.round(rng.normal(scale=3, size=80), 1), "narrow": np.round(rng.normal(scale=0.2, size=90), 2),
              "one value": np.full(5, 0.5), "above": base[:40] + 10, "below": base[:40] - 10, "same": base,
              "halves": np.array([-50.0, 50.0])}
    current = pd.concat([pd.DataFrame({"g": g, "x": v}) for g, v in groups.items()] + [pd.DataFrame({"g": ["empty"], "x": [np.nan]})])
    frames = spark.createDataFrame(pd.DataFrame({"x": base})), spark.createDataFrame(current)
    whole = {r.g: r for r in dr.all_tests(*frames, ["x"], ["g"]).collect()}
    monkeypatch.setattr("cardlens.operators.ordering.ROWS_PER_TASK", 40)
    cut = {r.g: r for r in dr.all_tests(*frames, ["x"], ["g"]).collect()}
    assert set(whole) == set(cut) == {*groups, "empty"}
    for found in (whole, cut):
        assert found["empty"].statistic is None and found["empty"].wasserstein is None
        for g, values in groups.items():
            ks, area = _brute_force(base, values)
            assert abs(found[g].statistic - ks) < 1e-12 and abs(found[g].wasserstein - area) < 1e-9, g
            assert found[g].k == len(np.union1d(base, values))
