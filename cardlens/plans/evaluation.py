"""Evaluation jobs: how well each model version's stored scores rank customers.

Every job reads ``model_scores`` and ``customer_features`` from
``tables_dir`` and groups by (model_name, model_version, split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.operators import evaluation as ev
from cardlens.operators.calibration import STEP, calibration_steps, check_steps
from cardlens.plans.common import scored_rows, table
from cardlens.schema import BASELINE_MODEL, CHAMPION_MODEL, SCORE_GROUP
from cardlens.session import materialize

G = SCORE_GROUP


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC per model version and split; tied scores count half."""
    return ev.roc_auc(scored_rows(spark, tables_dir), G)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False and true positive rates at every distinct score threshold."""
    return ev.roc_curve(scored_rows(spark, tables_dir), G)


def ks_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest gap between cumulative positive and negative shares by descending score."""
    return ev.ks_statistic(scored_rows(spark, tables_dir), G)


def ks_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative class shares at each distinct score, for the KS chart."""
    return ev.ks_curve(scored_rows(spark, tables_dir), G)


def lift_at_k(spark: SparkSession, tables_dir: str, k: float = 0.10) -> DataFrame:
    """Target rate of the top k share of scores over the overall rate."""
    return ev.lift_at_k(scored_rows(spark, tables_dir), G, k)


def quantile_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score decile of each scored customer, by interpolated quantile edges."""
    out = ev.quantile_buckets(scored_rows(spark, tables_dir), G)
    return out.select(*G, "customer_id", "propensity_score", "bucket")


def decile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, response rate, lift and cumulative shares per score decile, highest first."""
    return ev.decile_table(ev.quantile_buckets(scored_rows(spark, tables_dir), G), G)


def lift_gain_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lift by decile position and cumulative gain against population share."""
    return ev.lift_gain_curve(decile_table(spark, tables_dir), G)


def score_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of scores per class on a 200-point grid."""
    return ev.score_density(scored_rows(spark, tables_dir), G)


def evaluate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC, KS and lift at 10% per model version and split, rounded to six places."""
    return ev.evaluate(scored_rows(spark, tables_dir), G)


def quality_gate(spark: SparkSession, tables_dir: str, auc_min: float = 0.75, ks_min: float = 0.35,
                 lift_min: float = 2.0) -> DataFrame:
    """Pass or fail each model version and split against the AUC, KS and lift targets (strict)."""
    m = evaluate_models(spark, tables_dir)
    ok = {"auc_ok": F.col("auc") > auc_min, "ks_ok": F.col("ks") > ks_min, "lift_ok": F.col("lift_at_10") > lift_min}
    m = m.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in ok.items()})
    return m.select(*G, "auc", "ks", "lift_at_10", "auc_ok", "ks_ok", "lift_ok",
                    (F.col("auc_ok") & F.col("ks_ok") & F.col("lift_ok")).alias("passed"))


def latest_stages(events: DataFrame) -> DataFrame:
    """Current stage of each (model_name, version): its latest event, ties by higher event_id."""
    latest = events.groupBy("model_name", "version").agg(
        F.max(F.struct("changed_at", "event_id", "stage")).alias("_e"))
    return latest.select("model_name", "version", F.col("_e.stage").alias("current_stage"),
                         F.col("_e.changed_at").alias("since"))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model versions ranked by valid-split AUC, with role, KS and lift.

    The ranking window runs over one row per model version, a small table.
    """
    m = ev.evaluate(scored_rows(spark, tables_dir).where(F.col("split") == "valid"), G)
    stages = latest_stages(table(spark, tables_dir, "model_stage_events"))
    m = m.join(stages.select("model_name", F.col("version").alias("model_version"), "current_stage"),
               ["model_name", "model_version"], "left")
    role = (F.when((F.col("model_name") == CHAMPION_MODEL) & (F.col("current_stage") == "Production"), "Champion")
            .when(F.col("model_name") == BASELINE_MODEL, "Baseline").otherwise("Challenger"))
    rank = F.rank().over(Window.orderBy(F.col("auc").desc_nulls_last()))
    return m.select("model_name", "model_version", rank.cast("int").alias("rank"), role.alias("role"),
                    "auc", "ks", "lift_at_10")


def approx_decile_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate decile edges of the score per model version and split (rank error 0.0001 n)."""
    return ev.approx_quantile_edges(scored_rows(spark, tables_dir), G)


def promotion_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate version against the version it would replace, on their common test customers.

    Consecutive versions by numeric value form a pair; promote when the
    candidate's AUC is at least the incumbent's.
    """
    rows = scored_rows(spark, tables_dir).where(F.col("split") == "test")
    rows = rows.withColumn("_v", F.col("model_version").cast("long"))
    inc = rows.select("model_name", F.col("model_version").alias("incumbent_version"), "_v", "customer_id",
                      F.col("propensity_score").alias("_si"), "target")
    cand = rows.select("model_name", F.col("model_version").alias("candidate_version"),
                       (F.col("_v") - 1).alias("_v"), "customer_id", F.col("propensity_score").alias("_sc"))
    common = inc.join(cand, ["model_name", "_v", "customer_id"])
    pair = ["model_name", "incumbent_version", "candidate_version"]
    long = common.select(*pair, "target", F.explode(F.array(
        F.struct(F.lit("incumbent").alias("side"), F.col("_si").alias("propensity_score")),
        F.struct(F.lit("candidate").alias("side"), F.col("_sc").alias("propensity_score")))).alias("_s"))
    long = long.select(*pair, "target", "_s.side", "_s.propensity_score")
    auc = ev.roc_auc(long, pair + ["side"])
    wide = auc.groupBy(*pair).agg(
        F.max(F.when(F.col("side") == "incumbent", F.col("rows"))).alias("common_rows"),
        F.max(F.when(F.col("side") == "incumbent", F.col("auc"))).alias("incumbent_auc"),
        F.max(F.when(F.col("side") == "candidate", F.col("auc"))).alias("candidate_auc"))
    # Pairs without a common customer are reported too: nothing speaks for their candidate.
    versions = table(spark, tables_dir, "model_scores").select(
        "model_name", "model_version", F.col("model_version").cast("long").alias("_v")).distinct()
    pairs = versions.select("model_name", F.col("model_version").alias("incumbent_version"), "_v").join(
        versions.select("model_name", F.col("model_version").alias("candidate_version"), (F.col("_v") - 1).alias("_v")),
        ["model_name", "_v"]).drop("_v")
    wide = pairs.join(wide, pair, "left").na.fill(0, ["common_rows"])
    promote = F.coalesce(F.col("candidate_auc") >= F.col("incumbent_auc"), F.lit(False))
    return wide.select(*pair, "common_rows", "incumbent_auc", "candidate_auc", promote.alias("promote"))


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model version's scores as card-opening rates, fitted on the valid split and checked on the test split."""
    version = ["model_name", "model_version"]
    rows = scored_rows(spark, tables_dir).where(~F.isnan("propensity_score"))
    valid, test = (rows.where(F.col("split") == split) for split in ("valid", "test"))
    steps = materialize(calibration_steps(valid, version, "propensity_score", "target"))
    return check_steps(steps, test, version, "propensity_score", "target").select(*version, "step", *STEP, "calibrated", "test_rows", "test_positives", "test_rate")
