"""Serving-telemetry jobs over the request log and scraped metric samples.

Windows are UTC intervals [start, end) aligned to the epoch; a late row
counts in the window of its own timestamp.  Request-log copies share their
request_id and are counted once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import telemetry as tm
from cardlens.plans.common import table
from cardlens.plans.evaluation import latest_stages
from cardlens.plans.serving import accepted_requests
from cardlens.schema import CHAMPION_MODEL, FEATURES
from cardlens.sources import requests as rq


def request_log(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """The request log projected to ``cols``, one row per request_id.

    Copies of a request are identical, so the projection plus ``distinct``
    (a hash aggregate on the columns, no buffers) removes them.
    """
    return table(spark, tables_dir, "request_log").select("request_id", *cols).distinct()


def _predictions(log: DataFrame) -> DataFrame:
    return log.where((F.col("endpoint") == "/predict") & (F.col("status") == 200))


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and errors per 5-minute window, endpoint and status."""
    log = request_log(spark, tables_dir, "ts", "endpoint", "status", "error_type").withColumn(
        "window_start", tm.window_start("ts", "5 minutes"))
    return log.groupBy("window_start", "endpoint", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count("error_type").alias("errors"))


def event_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions per second over 5-minute windows sliding by one minute, per model and version."""
    p = _predictions(request_log(spark, tables_dir, "ts", "endpoint", "status", "model_name", "model_version"))
    p = p.withColumn("window_start", tm.window_start("ts", "5 minutes", "1 minute"))
    out = p.groupBy("window_start", "model_name", "model_version").agg(F.count(F.lit(1)).alias("predictions"))
    return out.withColumn("rate", F.col("predictions") / 300.0)


def error_counts(log: DataFrame, seconds: int) -> DataFrame:
    w = tm.window_start("ts", f"{seconds} seconds")
    is_pred = (F.col("endpoint") == "/predict") & (F.col("status") == 200)
    out = log.groupBy(w.alias("window_start")).agg(
        F.count("error_type").alias("errors"), F.sum(F.when(is_pred, 1).otherwise(0)).cast("long").alias("predictions"),
        F.count(F.lit(1)).alias("requests"))
    e, p = F.col("errors") / float(seconds), F.col("predictions") / float(seconds)
    return out.withColumn("error_rate", e / (e + p + 0.0001))


def error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction error rate per 5-minute window from per-second error and prediction rates."""
    return error_counts(request_log(spark, tables_dir, "ts", "endpoint", "status", "error_type"), 300).select("window_start", "errors", "predictions",
                                                                     "error_rate")


def _latency_wide(log: DataFrame, by: list[str]) -> DataFrame:
    log = log.withColumn("window_start", tm.window_start("ts", "1 hour"))
    return tm.cumulative_buckets(log, ["window_start"] + by, "latency_seconds", tm.LATENCY_BOUNDS)


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative latency bucket counts with sum and count, per hour, method and endpoint."""
    keys = ["window_start", "method", "endpoint"]
    wide = _latency_wide(request_log(spark, tables_dir, "ts", "method", "endpoint", "latency_seconds"),
                         ["method", "endpoint"])
    out = tm.stack_buckets(wide, keys, tm.LATENCY_BOUNDS)
    return out.select(*keys, "le", "bucket_count", F.col("_sum").alias("latency_sum"),
                      F.col("_count").cast("long").alias("latency_count"))


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated p50, p95 and p99 latency from the bucket counts, per hour, method and endpoint."""
    wide = _latency_wide(request_log(spark, tables_dir, "ts", "method", "endpoint", "latency_seconds"),
                         ["method", "endpoint"])
    return wide.select("window_start", "method", "endpoint",
                       *[tm.bucket_quantile(q, tm.LATENCY_BOUNDS).alias(n)
                         for q, n in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99"))])


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hour cumulative counts of served scores at 0.0, 0.1, ..., 1.0 and +Inf, with rates per second."""
    p = _predictions(request_log(spark, tables_dir, "ts", "endpoint", "status", "propensity_score")).where(
        F.col("propensity_score").isNotNull())
    p = p.withColumn("window_start", tm.window_start("ts", "1 hour"))
    wide = tm.cumulative_buckets(p, ["window_start"], "propensity_score", tm.SCORE_BOUNDS)
    out = tm.stack_buckets(wide, ["window_start"], tm.SCORE_BOUNDS)
    return out.select("window_start", "le", "bucket_count", (F.col("bucket_count") / 3600.0).alias("rate"))


def windowed_mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean served score per hour and model version."""
    p = _predictions(request_log(spark, tables_dir, "ts", "endpoint", "status", "propensity_score",
                                 "model_version")).where(F.col("propensity_score").isNotNull())
    out = p.groupBy(tm.window_start("ts", "1 hour").alias("window_start"), "model_version").agg(
        F.count(F.lit(1)).alias("predictions"), F.sum("propensity_score").alias("_s"))
    return out.select("window_start", "model_version", "predictions", (F.col("_s") / F.col("predictions")).alias("mean_score"))


# Feature-value histogram bounds of the scoring service: 20 evenly spaced values from -3 to 3.
FEATURE_BOUNDS = [float(x) for x in np.linspace(-3.0, 3.0, 20)]


def request_feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative histogram of each requested feature value on bounds from -3 to 3 and +Inf."""
    rows = rq.expand_vector(accepted_requests(spark, tables_dir))
    long = rows.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("v"))
                                           for f in FEATURES])).alias("x")).select("x.*")
    aggs = [F.sum(F.when(F.col("v") <= F.lit(b), 1).otherwise(0)).cast("long").alias(f"_b{i}")
            for i, b in enumerate(FEATURE_BOUNDS)]
    aggs += [F.count(F.lit(1)).alias(f"_b{len(FEATURE_BOUNDS)}"), F.sum("v").alias("value_sum"),
             F.count("v").alias("value_count")]
    wide = long.groupBy("feature").agg(*aggs)
    les = FEATURE_BOUNDS + [float("inf")]
    stacked = F.array(*[F.struct(F.lit(i).cast("long").alias("bound_index"), F.lit(le).alias("le"),
                                 F.col(f"_b{i}").alias("bucket_count")) for i, le in enumerate(les)])
    out = wide.select("feature", F.explode(stacked).alias("_r"), "value_sum", "value_count")
    return out.select("feature", "_r.bound_index", "_r.le", "_r.bucket_count", "value_sum",
                      F.col("value_count").cast("long"))


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric samples with their label text; stored copies are identical and counted once."""
    samples = tm.with_series_text(table(spark, tables_dir, "metric_samples"))
    return samples.select("instance", "metric", "labels_text", "scraped_at", "value").distinct()


COUNTER_SUFFIXES = ("_total", "_bucket", "_count", "_sum")


def counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily increase and per-second rate of each cumulative counter series, allowing restarts."""
    s = _samples(spark, tables_dir)
    cond = None
    for suf in COUNTER_SUFFIXES:
        c = F.col("metric").endswith(suf)
        cond = c if cond is None else cond | c
    return tm.counter_increase(s.where(cond), ["instance", "metric", "labels_text"], "scraped_at", "value", "1 day")


def scraped_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily p50, p95 and p99 request latency from the bucket counters scraped off all serving processes."""
    label = lambda name: F.col("labels")[name].alias(name)
    samples = (tm.with_series_text(table(spark, tables_dir, "metric_samples"))
               .where(F.col("metric") == "api_request_latency_seconds_bucket")
               .select("instance", "labels_text", label("method"), label("endpoint"), label("le"), "scraped_at", "value").distinct())
    increase = tm.counter_increase(samples, ["instance", "labels_text", "method", "endpoint", "le"], "scraped_at", "value", "1 day")
    keys = ["window_start", "method", "endpoint"]
    counts = (increase.withColumn("bound", F.expr("try_cast(le as double)")).where("bound is not null and not isnan(bound)")
              .groupBy(*keys, "bound").agg(F.sum("increase").alias("count")))
    return tm.scraped_quantiles(counts, keys, {"p50": 0.5, "p95": 0.95, "p99": 0.99})


GAUGES = ["drift_detected", "drift_score", "drifted_features_count", "model_load_time_seconds"]


def latest_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last scraped value of each gauge series."""
    s = _samples(spark, tables_dir).where(F.col("metric").isin(GAUGES))
    return tm.last_value(s, ["instance", "metric", "labels_text"], "scraped_at", "value")


def hourly_drift_gauges(spark: SparkSession, tables_dir: str, by_instance: bool) -> DataFrame:
    s = _samples(spark, tables_dir).where(F.col("metric").isin("drift_score", "drifted_features_count"))
    s = s.withColumn("window_start", tm.window_start("scraped_at", "1 hour"))
    keys = (["instance"] if by_instance else []) + ["window_start", "metric"]
    last = tm.last_value(s, keys, "scraped_at", "value")
    base = keys[:-1]
    return last.groupBy(*base).agg(
        F.max(F.when(F.col("metric") == "drift_score", F.col("value"))).alias("drift_share"),
        F.max(F.when(F.col("metric") == "drifted_features_count", F.col("value"))).alias("drifted_count"))


# Alert rules over the drift gauges: name, gauge column, strict lower limit.
ALERT_RULES = [("drift_share_high", "drift_share", 0.1), ("drift_share_critical", "drift_share", 0.3),
               ("many_drifted_features", "drifted_count", 5.0)]


def drift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts fired per drift instance and hour from the last drift gauge values."""
    g = hourly_drift_gauges(spark, tables_dir, by_instance=True)
    fired = F.array(*[F.when(F.col(col) > limit, F.struct(F.lit(name).alias("alert"), F.col(col).alias("value")))
                      for name, col, limit in ALERT_RULES])
    out = g.select("instance", "window_start", F.explode(F.filter(fired, lambda x: x.isNotNull())).alias("_a"))
    return out.select("instance", "window_start", "_a.alert", "_a.value")


def serving_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly serving health with green, yellow or red bands.

    Requests, p95 latency of /predict over all methods, error rate over the
    hour, and the last drift share and drifted count scraped in the hour.
    """
    log = request_log(spark, tables_dir, "ts", "method", "endpoint", "status", "error_type", "latency_seconds")
    base = error_counts(log, 3600).select("window_start", "requests", "error_rate")
    wide = _latency_wide(log.where(F.col("endpoint") == "/predict"), [])
    p95 = wide.select("window_start", tm.bucket_quantile(0.95, tm.LATENCY_BOUNDS).alias("p95_latency"))
    gauges = hourly_drift_gauges(spark, tables_dir, by_instance=False)
    out = base.join(p95, "window_start", "left").join(gauges, "window_start", "left")
    return out.select(
        "window_start", "requests", "p95_latency", "error_rate", "drift_share", "drifted_count",
        tm.band(F.col("requests"), 100, 1000).alias("requests_band"),
        tm.band(F.col("p95_latency"), 0.5, 1.0).alias("latency_band"),
        tm.band(F.col("error_rate"), 0.01, 0.05).alias("error_band"),
        tm.band(F.col("drift_share"), 0.1, 0.3).alias("drift_share_band"),
        tm.band(F.col("drifted_count"), 3, 8).alias("drifted_count_band"))


def serving_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model version's current registry stage, since when, and whether it serves."""
    st = latest_stages(table(spark, tables_dir, "model_stage_events"))
    return st.select("model_name", "version", "current_stage", "since",
                     (F.col("current_stage") == "Production").alias("serving"))


def attach_model_version(spark: SparkSession, tables_dir: str, model_name: str = CHAMPION_MODEL) -> DataFrame:
    """Each successful prediction stamped with the version in Production when it was served."""
    events = table(spark, tables_dir, "model_stage_events").where(
        (F.col("model_name") == model_name) & (F.col("stage") == "Production"))
    preds = _predictions(request_log(spark, tables_dir, "ts", "endpoint", "status", "model_version")).select(
        "request_id", "ts", "model_version")
    stamped = tm.asof_stage(events, preds)
    return stamped.select("request_id", "ts", F.col("model_version").alias("logged_version"), "serving_version",
                          (F.col("serving_version") == F.col("model_version")).alias("matches"))
