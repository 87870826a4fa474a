"""Scoring with boosted trees: margins, probabilities, Shapley additivity, persistence; the logistic baseline."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardlens.operators import evaluation as ev
from cardlens.operators import models as ml
from cardlens.plans.features import feature_table
from cardlens.schema import FEATURES

SMALL = ml.BoostParams(max_rounds=6, leaves=8, depth=3, min_rows_per_leaf=5, patience=3)


def _leaf(forest, tree, row):
    node = 0
    while forest.feature[tree, node] >= 0:
        right = row[forest.feature[tree, node]] > forest.threshold[tree, node]
        node = (forest.right if right else forest.left)[tree, node]
    return forest.value[tree, node]


def test_patience_rule():
    aucs = [0.5, 0.6, 0.55, 0.6, 0.58, 0.57, 0.7]
    assert ml.patience_curve(aucs, 3, 1000) == (2, 5)
    assert ml.patience_curve(aucs, 10, 1000) == (7, 7)
    assert ml.patience_curve(aucs, 10, 4) == (2, 4)


def test_logistic_baseline_beats_chance(spark, sf001):
    from cardlens.plans.features import standardize
    ft = feature_table(spark, sf001).persist()
    z = standardize(ft, ft.where(F.col("split") == "train"), FEATURES)
    model, _ = ml.fit_logistic(z.where(F.col("split") == "train"), FEATURES)
    scored = ml.positive_probability(model, z.where(F.col("split") == "valid"), "propensity_score")
    auc = ev.roc_auc(scored, []).first()
    assert auc.auc > 0.5
    bounds = scored.agg(F.min("propensity_score"), F.max("propensity_score")).first()
    assert 0 < bounds[0] and bounds[1] < 1


def test_auc_of_each_round_equals_all_pairs_however_margins_are_cut(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({"a": rng.integers(0, 9, 400).astype(float), "b": rng.normal(size=400), "target": rng.integers(0, 2, 400)})
    feature, threshold = np.array([[0, -1, -1], [1, -1, -1], [0, -1, -1]]), np.array([[3.0, 0, 0], [0.2, 0, 0], [6.0, 0, 0]])
    child = lambda n: np.array([[n, -1, -1]] * 3)
    forest = ml.Forest(feature, threshold, child(1), child(2), rng.normal(size=(3, 3)), np.ones((3, 3)), np.zeros((3, 3)), np.ones(3), 3)
    table = spark.createDataFrame(rows).repartition(3)
    for per_range in (1_000_000, 90):
        found = ml.round_aucs(table, forest, ["a", "b"], low=1, rows_per_range=per_range)
        assert found["round"].tolist() == [2, 3]
        for after, auc in zip(found["round"], found["valid_auc"]):
            m, y = np.cumsum(ml.leaf_values(forest, rows[["a", "b"]].to_numpy()), axis=1)[:, after - 1], rows["target"].to_numpy()
            above = m[y == 1][:, None] - m[y == 0]
            assert auc == ((above > 0).sum() + (above == 0).sum() / 2) / above.size
