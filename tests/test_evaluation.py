"""Score evaluation against expected-result SQL at sf0.01 and brute force on small built rows."""

import itertools

import pytest

from cardlens.operators import evaluation as ev
from cardlens.plans import evaluation as pe
from cardlens.plans.sql import load
from helpers import assert_frames_equal

G = ["model_name", "model_version", "split"]


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_auc_ks_lift_on_ties_and_one_class(spark):
    # Made-up scores with ties, a null score and a one-class group.
    rows = [("a", i, s, y) for i, (s, y) in enumerate(
        [(0.9, 1), (0.9, 0), (0.8, 1), (0.5, 0), (0.5, 1), (0.5, 0), (0.1, 0), (None, 1), (0.3, 0), (0.3, 1)])]
    rows += [("b", 100 + i, s, 1) for i, s in enumerate([0.2, 0.4, 0.4])]
    df = spark.createDataFrame(rows, "g string, customer_id bigint, propensity_score double, target bigint")
    auc = {r.g: r.auc for r in ev.roc_auc(df, ["g"]).collect()}
    a = [r for r in rows if r[0] == "a" and r[2] is not None]
    assert abs(auc["a"] - _brute_auc([r[2] for r in a], [r[3] for r in a])) < 1e-12
    assert auc["b"] is None
    ks = {r.g: r for r in ev.ks_statistic(df, ["g"]).collect()}
    assert ks["b"].ks is None
    lift = {r.g: r for r in ev.lift_at_k(df, ["g"], 0.3).collect()}
    # 9 scored rows, top floor(2.7) = 2: scores 0.9 (ids 0, 1 by ascending id) -> one positive.
    assert lift["a"].top_rows == 2 and lift["a"].top_positives == 1
    assert abs(lift["a"].lift - (1 / 2) / (4 / 9)) < 1e-12


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from cardlens.plans.common import scored_rows
    rows = scored_rows(spark, sf001)
    one = ev.evaluate(rows.repartition(1), G).toPandas()
    many = ev.evaluate(rows.repartition(13), G).toPandas()
    assert_frames_equal(one, many, G)


def test_roc_curve_area_equals_auc(spark, sf001):
    curve = pe.roc_curve(spark, sf001).toPandas()
    auc = pe.roc_auc(spark, sf001).toPandas().set_index(G)["auc"]
    for key, grp in curve.groupby(G):
        pts = grp.sort_values(["fpr", "tpr"])
        area = float(((pts["fpr"].diff().fillna(0)) * (pts["tpr"] + pts["tpr"].shift().fillna(0)) / 2).sum())
        assert abs(area - auc[key]) < 1e-9
