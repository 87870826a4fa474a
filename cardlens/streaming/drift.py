"""Drift analysed per 7-day event-time window of streamed captures.

Redeliveries are dropped by streaming deduplication on capture_id.  Each
micro-batch appends its captures to a capture store (one partition per
batch, rewritten on replay), then re-analyses every window the batch touched
that holds at least 100 captures, over all of that window's captures so far,
and appends the results and drift gauges to the history under the batch id.
The newest analysis of each window is its current verdict.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import drift as dr
from cardlens.plans.monitoring import MIN_SAMPLES, baseline
from cardlens.sources import captures as cp
from cardlens.streaming.common import latest_per_key, read_batches, run_available, stream_root, table_stream, \
    without_redeliveries, write_batch

RESULT_COLUMNS = ["window_start", "drift_detected", "drift_share", "drifted_count", "total_features",
                  "drifted_features", "drift_scores", "baseline_rows", "current_rows"]


def run(spark: SparkSession, tables_dir: str, source: str | None = None, max_files: int | None = None) -> str:
    root = stream_root(spark, "drift", source or tables_dir)
    store, history, gauges = (os.path.join(root, n) for n in ("captures", "history", "gauges"))
    base = baseline(spark, tables_dir).persist()
    caps = without_redeliveries(table_stream(spark, source or tables_dir, "prediction_captures", max_files), "capture_id")
    flat = cp.flatten_captures(caps).withColumn("window_start", F.window("event_time", "7 days").start)

    def analyse(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id)
        touched = batch.select("window_start").distinct()
        everything = spark.read.parquet(store).where(F.col("batch_id") <= batch_id)
        current = everything.join(touched, "window_start")
        sizes = current.groupBy("window_start").agg(F.count(F.lit(1)).alias("_n"))
        current = current.join(sizes.where(F.col("_n") >= MIN_SAMPLES), "window_start").drop("_n").persist()
        if current.isEmpty():
            current.unpersist()
            return
        feats = dr.comparable_names(base, current.drop("batch_id", "window_start"))
        per = dr.choose_test(dr.all_tests(base, current, feats, by=["window_start"]))
        summary = dr.dataset_summary(per, ["window_start"]).persist()
        write_batch(summary, history, batch_id)
        g = summary.select("window_start", F.explode(F.array(
            F.struct(F.lit("drift_detected").alias("metric"), F.col("drift_detected").cast("double").alias("value")),
            F.struct(F.lit("drift_score").alias("metric"), F.col("drift_share").alias("value")),
            F.struct(F.lit("drifted_features_count").alias("metric"),
                     F.col("drifted_count").cast("double").alias("value")))).alias("g")).select("window_start", "g.*")
        write_batch(g, gauges, batch_id)
        summary.unpersist()
        current.unpersist()

    run_available(flat.writeStream.foreachBatch(analyse), os.path.join(root, "checkpoint"))
    return history


def stream_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current drift verdict of every 7-day window with at least 100 streamed captures."""
    history = run(spark, tables_dir)
    rows = read_batches(spark, history)
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp, drift_detected boolean, drift_share double, "
                                         "drifted_count bigint, total_features bigint, drifted_features array<string>, "
                                         "drift_scores map<string,double>, baseline_rows bigint, current_rows bigint")
    return latest_per_key(rows, ["window_start"]).select(*RESULT_COLUMNS)
