"""Training jobs: champion and challenger models, learning curve, importance, persistence and scoring.

All models train on the model-ready feature table (valid rows of
customer_features with the 33 features).  The champion is fitted once per
feature table and parameter set and kept in the workspace model store, so
every job that needs "the saved champion" reads the same model.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import evaluation as ev
from cardlens.operators import models as ml
from cardlens.operators.boosting import Booster
from cardlens.plans.common import table
from cardlens.plans.features import feature_table, standardize
from cardlens.schema import CHAMPION_MODEL, FEATURES, LABEL
from cardlens.session import tables_workspace, workspace
from cardlens.sources.sinks import write_table


def _fingerprint(spark: SparkSession, tables_dir: str, params: ml.BoostParams, tag: str) -> str:
    """Key of a fitted model: the feature table's location and content, the parameters and a tag.

    The content is known by its row count and the sum of its row hashes, so changed data always lead to a new fit.
    """
    stored = table(spark, tables_dir, "customer_features")
    rows, content = stored.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*stored.columns).cast("decimal(20,0)"))).first()
    return hashlib.sha1(f"{tables_dir.rstrip('/')}|{rows}|{content}|{params.key()}|{tag}".encode()).hexdigest()[:16]


def next_version(spark: SparkSession, tables_dir: str, model_name: str = CHAMPION_MODEL) -> str:
    """One more than the highest registered version of the model, as text."""
    ev_ = table(spark, tables_dir, "model_stage_events").where(F.col("model_name") == model_name)
    top = ev_.agg(F.max(F.col("version").cast("long")).alias("v")).first()["v"]
    return str((top or 0) + 1)


@dataclass
class BoostedFit:
    path: str
    forest: ml.Forest
    features: list[str]
    best_round: int
    last_round: int
    curve: pd.DataFrame
    train_seconds: float
    version: str


def _fit(train: DataFrame, valid: DataFrame, params: ml.BoostParams) -> tuple[ml.Forest, pd.DataFrame, int, int]:
    """Boosted trees up to where the patience rule ends fitting, the validation AUC by round, the best round and the last.

    The earliest possible end is ``patience`` rounds after the best one known, so just these rounds are added before the
    next look at the validation rows.  Without patience all rounds are fitted and there is no curve.
    """
    booster = Booster(train, FEATURES, params, LABEL)
    curve = pd.DataFrame({"round": pd.Series(dtype="int32"), "valid_auc": pd.Series(dtype="float64")})
    if not params.patience:
        booster.add_rounds(params.max_rounds)
        booster.close()
        return booster.forest(), curve, params.max_rounds, params.max_rounds
    best, done = 1, 0
    while done < min(params.max_rounds, best + params.patience):
        low, done = done, min(params.max_rounds, best + params.patience)
        booster.add_rounds(done - low)
        curve = pd.concat([curve, _round_aucs(valid, booster.forest(), FEATURES, low, done)], ignore_index=True)
        best, _ = ml.patience_curve([None if pd.isna(a) else float(a) for a in curve["valid_auc"]], params.patience, params.max_rounds)
    booster.close()
    return booster.forest(), curve, best, done


def _round_aucs(valid: DataFrame, forest: ml.Forest, features: list[str], low: int, high: int) -> pd.DataFrame:
    """Validation AUC after each round above ``low`` up to ``high``."""
    return ml.round_aucs(valid, forest, features, LABEL, low, high)


def fit_boosted_job(spark: SparkSession, tables_dir: str, params: ml.BoostParams, tag: str,
                    refit: bool = False) -> BoostedFit:
    """Fit (or reload) boosted trees on train rows and apply the validation patience rule.

    ``refit`` trains anew even if the store has a model of the same data and parameters.
    """
    key = _fingerprint(spark, tables_dir, params, tag) + (f"-{uuid.uuid4().hex[:8]}" if refit else "")
    path = workspace(spark, "models", tag, key)
    if ml.saved_info(path) is None:
        rows = feature_table(spark, tables_dir).persist()
        start = time.time()
        forest, curve, best, last = _fit(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "valid"), params)
        rows.unpersist()
        spark.createDataFrame(curve, "round int, valid_auc double").write.mode("overwrite").parquet(os.path.join(path, "curve"))
        ml.save_forest(forest, path, FEATURES, {"best_round": best, "last_round": last, "train_seconds": time.time() - start,
                                                "version": next_version(spark, tables_dir), "params": params.key()})
    forest, info = ml.load_forest(path)
    curve = spark.read.parquet(os.path.join(path, "curve")).toPandas().sort_values("round").reset_index(drop=True)
    return BoostedFit(path, forest, info["features"], info["best_round"], info["last_round"], curve, info["train_seconds"], info["version"])


def champion(spark: SparkSession, tables_dir: str, refit: bool = False) -> BoostedFit:
    return fit_boosted_job(spark, tables_dir, ml.CHAMPION, "champion", refit)


def score_with(fit: BoostedFit, df: DataFrame, keys: list[str], out: str = "score") -> DataFrame:
    """Positive-class probability of the kept rounds."""
    ml.check_inputs(df, fit.features)
    return ml.score_rounds(df, fit.forest, fit.features, keys, fit.best_round, out)


def champion_learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation AUC after each boosting round of the champion; the best round under patience 100."""
    fit = champion(spark, tables_dir)
    c = fit.curve.copy()
    c["is_best"] = c["round"] == fit.best_round
    return spark.createDataFrame(c[["round", "valid_auc", "is_best"]], "round int, valid_auc double, is_best boolean")


def _scored_splits(spark: SparkSession, tables_dir: str, fit: BoostedFit) -> DataFrame:
    ft = feature_table(spark, tables_dir)
    held = ft.where(F.col("split").isin("valid", "test"))
    return score_with(fit, held, ["customer_id", "split", LABEL], "propensity_score")


def champion_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the champion with early stopping and report AUC, KS, lift and the best round per holdout.

    Writes the scored valid and test tables, the decile table of valid scores
    and the gain importance table next to the saved model.
    """
    fit = champion(spark, tables_dir)
    out = os.path.join(fit.path, "outputs")
    write_table(_scored_splits(spark, tables_dir, fit), os.path.join(out, "scored"), partition_by=["split"])
    scored = spark.read.parquet(os.path.join(out, "scored"))
    valid = scored.where(F.col("split") == "valid")
    write_table(ev.decile_table(ev.quantile_buckets(valid, ["split"]), ["split"]), os.path.join(out, "deciles"))
    write_table(gain_importance_of(spark, fit), os.path.join(out, "gain_importance"))
    metrics = ev.evaluate(scored, ["split"])
    rates = scored.groupBy("split").agg(F.avg(LABEL).alias("target_rate"))
    return metrics.join(rates, "split").select(
        "split", "rows", "target_rate", "auc", "ks", "lift_at_10", F.lit(fit.best_round).cast("int").alias("best_round"))


def gain_importance_of(spark: SparkSession, fit: BoostedFit) -> DataFrame:
    g = ml.gain_table(fit.forest, fit.features, fit.best_round)
    total = g["gain"].sum()
    g["share"] = g["gain"] / total if total > 0 else 0.0
    g["_order"] = range(len(g))
    g = g.sort_values(["gain", "_order"], ascending=[False, True]).reset_index(drop=True)
    g["rank"] = range(1, len(g) + 1)
    return spark.createDataFrame(g[["feature", "gain", "share", "rank"]],
                                 "feature string, gain double, share double, rank int")


def gain_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The champion's features ranked by total split gain over its kept rounds."""
    return gain_importance_of(spark, champion(spark, tables_dir))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the champion with its input columns, reload it, and compare scores on valid rows."""
    fit = champion(spark, tables_dir)
    target = workspace(spark, "models", "roundtrip", os.path.basename(fit.path))
    ml.save_forest(fit.forest, target, fit.features, {"best_round": fit.best_round, "version": fit.version})
    forest, info = ml.load_forest(target)
    valid = feature_table(spark, tables_dir).where(F.col("split") == "valid")
    before = score_with(fit, valid, ["customer_id"], "score_before")
    ml.check_inputs(valid, info["features"])
    after = ml.score_rounds(valid, forest, info["features"], ["customer_id"], info["best_round"], "score_after")
    both = before.join(after, "customer_id")
    return both.select("customer_id", "score_before", "score_after",
                       (F.col("score_before") == F.col("score_after")).alias("equal"))


def score_customer_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid customer with the saved champion and publish the scores by version.

    Replaces the version's partition of the workspace score table.
    """
    fit = champion(spark, tables_dir)
    ft = feature_table(spark, tables_dir)
    scored = score_with(fit, ft, ["customer_id"], "propensity_score")
    out = scored.select("customer_id", F.lit(CHAMPION_MODEL).alias("model_name"),
                        F.lit(fit.version).alias("model_version"), "propensity_score")
    path = tables_workspace(spark, tables_dir, "scores")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_name", "model_version").parquet(path))
    back = spark.read.parquet(path).where(
        (F.col("model_name") == CHAMPION_MODEL) & (F.col("model_version") == fit.version))
    return back.select("customer_id", "model_name", F.col("model_version").cast("string"), "propensity_score")


def challenger(spark: SparkSession, tables_dir: str) -> BoostedFit:
    return fit_boosted_job(spark, tables_dir, ml.CHALLENGER, "challenger")


def train_boosted_challenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree challenger (300 rounds, depth 4) scores of valid and test rows."""
    fit = challenger(spark, tables_dir)
    held = feature_table(spark, tables_dir).where(F.col("split").isin("valid", "test"))
    return ml.score_rounds(held, fit.forest, fit.features, ["customer_id", "split"], fit.forest.rounds, "score")


def _logistic(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, float, DataFrame]:
    ft = feature_table(spark, tables_dir).persist()
    z = standardize(ft, ft.where(F.col("split") == "train"), FEATURES)
    model, seconds = ml.fit_logistic(z.where(F.col("split") == "train"), FEATURES)
    return model, seconds, z


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression on standardized train rows; scores of valid and test rows."""
    model, _, z = _logistic(spark, tables_dir)
    held = z.where(F.col("split").isin("valid", "test"))
    return ml.positive_probability(model, held.select("customer_id", "split", *FEATURES)).select(
        "customer_id", "split", "score")


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact coefficients of the logistic baseline on the standardized scale, with each feature's mean and scale."""
    train = feature_table(spark, tables_dir).where(F.col("split") == "train").persist()
    if train.select(LABEL).distinct().count() < 2:
        raise ValueError("The training rows need both classes")
    scales = train.agg(*[F.struct(F.avg(f), F.stddev_pop(f)).alias(f) for f in FEATURES]).first()
    z = standardize(train, train, FEATURES).persist()
    fitted = ml.fit_logistic(z, FEATURES)[0].stages[-1]
    weights = ml.exact_logistic(z, FEATURES, np.append(fitted.coefficients.toArray(), fitted.intercept), LABEL)
    z.unpersist()
    train.unpersist()
    rows = [(f, float(w), scales[f][0], scales[f][1] or 1.0) for f, w in zip(FEATURES, weights)]
    return spark.createDataFrame([*rows, ("intercept", float(weights[-1]), None, None)],
                                 "feature string, coefficient double, mean double, scale double")


def challenger_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic baseline and boosted challenger ranked by valid AUC, with KS, lift and fit time.

    Saves both models, writes both models' valid scores and the leaderboard.
    """
    root = tables_workspace(spark, tables_dir, "challengers")
    lr_model, lr_seconds, z = _logistic(spark, tables_dir)
    ml.save_model(lr_model, os.path.join(root, "logistic_regression"), FEATURES)
    gbt = challenger(spark, tables_dir)
    ml.save_forest(gbt.forest, os.path.join(root, "boosted_trees"), FEATURES, {"rounds": gbt.forest.rounds})
    valid_z = z.where(F.col("split") == "valid")
    lr_scores = ml.positive_probability(lr_model, valid_z.select("customer_id", LABEL, *FEATURES), "propensity_score")
    valid = feature_table(spark, tables_dir).where(F.col("split") == "valid")
    gbt_scores = ml.score_rounds(valid, gbt.forest, gbt.features, ["customer_id", LABEL], gbt.forest.rounds,
                                 "propensity_score")
    both = (lr_scores.select("customer_id", LABEL, "propensity_score", F.lit("logistic_regression").alias("model"))
            .unionByName(gbt_scores.withColumn("model", F.lit("boosted_trees"))))
    write_table(both, os.path.join(root, "valid_scores"), partition_by=["model"])
    written = spark.read.parquet(os.path.join(root, "valid_scores"))
    metrics = ev.evaluate(written, ["model"])
    timing = spark.createDataFrame([("logistic_regression", "Baseline", float(lr_seconds)),
                                    ("boosted_trees", "Challenger", float(gbt.train_seconds))],
                                   "model string, role string, train_seconds double")
    board = metrics.join(timing, "model")
    from pyspark.sql import Window
    board = board.select("model", "role", "auc", "ks", "lift_at_10", "train_seconds",
                         F.rank().over(Window.orderBy(F.col("auc").desc_nulls_last())).cast("int").alias("rank"))
    write_table(board, os.path.join(root, "leaderboard"))
    return spark.read.parquet(os.path.join(root, "leaderboard"))
