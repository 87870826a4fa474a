"""Jobs that hold what was served against what is known: outcomes, stored features and releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.operators import evaluation as ev
from cardlens.operators import telemetry as tm
from cardlens.plans.common import scored_rows, table
from cardlens.plans.features import feature_table
from cardlens.plans.serving import accepted_requests
from cardlens.plans.telemetry import request_log
from cardlens.schema import CHAMPION_MODEL, FEATURES, LABEL
from cardlens.sources import requests as rq


def customer_number(text: str) -> Column:
    """The whole number that an id of ASCII digits stands for; null for other texts."""
    return F.regexp_extract(text, r"^\s*([0-9]+)\s*$", 1).try_cast("bigint")


def production_performance(spark: SparkSession, tables_dir: str, tolerated: float = 0.95) -> DataFrame:
    """Weekly AUC, KS and lift of served predictions by model version, beside the version's validation AUC.

    A customer counts once per week and version, with the latest prediction.
    ``auc_drop`` marks weeks under ``tolerated`` times the validation AUC.
    """
    log = request_log(spark, tables_dir, "ts", "endpoint", "status", "model_name", "model_version", "propensity_score",
                      "customer_id")
    served = (log.where("endpoint = '/predict' and status = 200 and propensity_score is not null")
              .withColumn("customer_id", customer_number("customer_id")).where("customer_id is not null")
              # One struct as the group key, so that a missing version is a group like any other in every join.
              .withColumn("served", F.struct(F.window("ts", "7 days").start.alias("window_start"), "model_name", "model_version")))
    latest = (served.groupBy("customer_id", "served")
              .agg(F.max(F.struct("ts", "request_id", "propensity_score")).alias("last"))
              .select("customer_id", "served", "last.propensity_score"))
    targets = table(spark, tables_dir, "customer_features").select("customer_id", LABEL).distinct()
    weekly = ev.ranking_metrics(latest.join(targets, "customer_id"), ["served"])
    valid = ev.roc_auc(scored_rows(spark, tables_dir).where("split = 'valid'"), ["model_name", "model_version"]).select(
        "model_name", "model_version", F.col("auc").alias("valid_auc"))
    weekly = weekly.select("served.*", F.col("rows").alias("customers"), "positives", "auc", "ks",
                           F.col("lift").alias("lift_at_10"))
    return weekly.join(valid, ["model_name", "model_version"], "left").select(
        "window_start", "model_name", "model_version", "customers", "positives", "auc", "ks", "lift_at_10", "valid_auc",
        (F.col("auc") < tolerated * F.col("valid_auc")).alias("auc_drop"))


def serving_feature_skew(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """How far the feature values that clients send are from the same customers' stored values, for each feature."""
    sent = rq.expand_vector(accepted_requests(spark, tables_dir)).select(
        customer_number("customer_id").alias("customer_id"), F.array(*FEATURES).alias("sent"))
    stored = feature_table(spark, tables_dir).select(
        "customer_id", F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("stored"))
    differences = F.zip_with("sent", "stored", lambda a, b: F.abs(a - b))
    # Grouping by customer first keeps the rows where the join left them and counts distinct customers on the way.
    by_customer = (sent.join(stored, "customer_id").select("customer_id", F.posexplode(differences).alias("at", "difference"))
                   .groupBy("customer_id", "at").agg(
                       F.count("*").alias("n"), F.count_if(F.col("difference") > tolerance).alias("off"),
                       F.sum("difference").alias("total"), F.max("difference").alias("most")))
    found = by_customer.groupBy("at").agg(
        F.sum("n").alias("compared"), F.sum("off").alias("mismatched"), F.count_if(F.col("off") > 0).alias("mismatched_customers"),
        F.sum("total").alias("total"), F.max("most").alias("max_difference"))
    names = spark.createDataFrame(list(enumerate(FEATURES)), "at int, feature string")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return names.join(found, "at", "left").select(
        "feature", count("compared"), count("mismatched"), count("mismatched_customers"),
        (F.col("mismatched") / F.col("compared")).alias("mismatch_share"),
        (F.col("total") / F.col("compared")).alias("mean_difference"), "max_difference")


def tenures(events: DataFrame) -> DataFrame:
    """One row for each promotion of a model: when the version began and ceased to serve, and if it had served before."""
    after = Window.partitionBy("model_name").orderBy("changed_at", "event_id").rowsBetween(1, Window.unboundedFollowing)
    own = Window.partitionBy("model_name", "version").orderBy("changed_at", "event_id")
    promoted = F.col("stage") == "Production"
    when = F.col("changed_at")
    return events.select(
        "event_id", "version", when.alias("promoted_at"), promoted.alias("promoted"),
        F.least(F.min(F.when(promoted, when)).over(after),
                F.min(F.when(~promoted, when)).over(own.rowsBetween(1, Window.unboundedFollowing))).alias("ended_at"),
        (F.coalesce(F.count_if(promoted).over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) > 0).alias("rollback"),
    ).where("promoted").drop("promoted")


def release_report(spark: SparkSession, tables_dir: str, model_name: str = CHAMPION_MODEL) -> DataFrame:
    """What happened after each promotion: time in service, errors, scores, and predictions of other versions."""
    served = tenures(table(spark, tables_dir, "model_stage_events").where(F.col("model_name") == model_name))
    log = request_log(spark, tables_dir, "ts", "endpoint", "status", "error_type", "model_version", "propensity_score")
    starts = served.select(F.col("event_id").alias("version"), F.col("promoted_at").alias("changed_at"), "event_id")
    stamped = tm.asof_stage(starts, log.where("endpoint = '/predict'")).withColumnRenamed("serving_version", "event_id")
    predicted, named = F.col("status") == 200, F.col("model_version").eqNullSafe(F.col("version"))
    traffic = (stamped.join(served, "event_id").where("ended_at is null or ts < ended_at").groupBy("event_id").agg(
        F.count("*").alias("requests"), F.count("error_type").alias("errors"), F.count_if(predicted).alias("predictions"),
        F.count_if(predicted & ~named).alias("other_version"), F.min(F.when(predicted & named, F.col("ts"))).alias("first_served_at"),
        F.avg(F.when(predicted, F.col("propensity_score"))).alias("mean_score")))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return served.join(traffic, "event_id", "left").select(
        "event_id", "version", "promoted_at", "ended_at", "rollback", count("requests"), count("errors"),
        (F.col("errors") / F.col("requests")).alias("error_share"), count("predictions"), count("other_version"),
        "first_served_at", "mean_score")
