"""Batch scoring of stored scoring requests with the saved champion.

Requests are parsed, validated (exactly 33 features), expanded by position
and integer-coerced before scoring; rejects are quarantined with their
reason and counts, and accepted rows are logged as captures for drift
monitoring.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import models as ml
from cardlens.plans import training
from cardlens.plans.serving import _requests
from cardlens.schema import CHAMPION_MODEL, FEATURES
from cardlens.session import tables_workspace
from cardlens.sources import requests as rq
from cardlens.sources.sinks import write_table

THRESHOLD = 0.5
SCORED_COLUMNS = ["request_id", "customer_id", "propensity_score", "will_open_card", "threshold", "model_name",
                  "model_version"]


def prepare(requests: DataFrame) -> DataFrame:
    """Parsed and validated requests with expanded, integer-coerced features (rejects included)."""
    v = rq.validate_requests(rq.parse_requests(requests))
    return rq.coerce_integers(rq.expand_vector(v))


def score_prepared(prepared: DataFrame, fit: training.BoostedFit, threshold: float = THRESHOLD) -> DataFrame:
    """Scores of accepted requests: rounded probability, decision on the unrounded score, model identity."""
    accepted = prepared.where(F.col("accepted")).select("request_id", "customer_id", "received_at",
                                                        *[F.col(c).cast("double").alias(c) for c in FEATURES])
    scored = ml.score_rounds(accepted, fit.forest, fit.features, ["request_id", "customer_id", "received_at"],
                             fit.best_round, "_p")
    scored = scored.join(accepted.select("request_id", *FEATURES), "request_id")
    return scored.select(
        "request_id", "customer_id", "received_at", *FEATURES,
        F.bround("_p", 6).alias("propensity_score"), (F.col("_p") >= threshold).alias("will_open_card"),
        F.lit(float(threshold)).alias("threshold"), F.lit(CHAMPION_MODEL).alias("model_name"),
        F.lit(fit.version).alias("model_version"))


def rejects(prepared: DataFrame) -> DataFrame:
    return prepared.where(~F.col("accepted")).select("request_id", "received_at", "error_type", "expected_count",
                                                     "actual_count")


def captures(scored: DataFrame) -> DataFrame:
    """Capture records of scored rows: the named features as a map, prediction, score and version."""
    feats = F.map_from_arrays(F.array(*[F.lit(f) for f in FEATURES]), F.array(*[F.col(f) for f in FEATURES]))
    return scored.select(F.col("request_id").alias("capture_id"), F.col("received_at"),
                         F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("ts_text"),
                         feats.alias("features"), F.col("will_open_card").cast("double").alias("prediction"),
                         "propensity_score", "model_version")


def batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score stored requests with the serving model; write rejects, captures and scored rows."""
    fit = training.champion(spark, tables_dir)
    root = tables_workspace(spark, tables_dir, "batch_scoring")
    prepared = prepare(_requests(spark, tables_dir)).persist()
    write_table(rejects(prepared), os.path.join(root, "rejects"))
    write_table(score_prepared(prepared, fit), os.path.join(root, "scored"))
    scored = spark.read.parquet(os.path.join(root, "scored"))
    write_table(captures(scored), os.path.join(root, "captures"))
    return scored.select(*SCORED_COLUMNS)
