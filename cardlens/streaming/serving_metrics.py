"""Serving metrics kept current over the request log read as a stream.

Copies of a request are dropped with streaming deduplication on
(request_id, ts) under a 4-day watermark; 5-minute windows are aggregated in
update mode, and every micro-batch writes the windows it changed into its
own partition, so the newest row per window is the current value and a
restart from the checkpoint never double counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.streaming.common import latest_per_key, read_batches, run_available, stream_root, table_stream, \
    write_batch

WATERMARK = "4 days"


def window_metrics(events: DataFrame, window: str = "5 minutes", seconds: int = 300) -> DataFrame:
    """Requests, errors, predictions, error rate and mean latency per window (batch or stream)."""
    is_pred = (F.col("endpoint") == "/predict") & (F.col("status") == 200)
    agg = events.groupBy(F.window("ts", window).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count("error_type").alias("errors"),
        F.sum(F.when(is_pred, 1).otherwise(0)).cast("long").alias("predictions"),
        F.avg("latency_seconds").alias("mean_latency"))
    e, p = F.col("errors") / float(seconds), F.col("predictions") / float(seconds)
    return agg.withColumn("error_rate", e / (e + p + 0.0001))


def run(spark: SparkSession, tables_dir: str, source: str | None = None, max_files: int | None = None) -> str:
    """Process everything available in the source; returns the output table path."""
    root = stream_root(spark, "serving_metrics", source or tables_dir)
    out = os.path.join(root, "windows")
    events = (table_stream(spark, source or tables_dir, "request_log", max_files)
              .withWatermark("ts", WATERMARK).dropDuplicates(["request_id", "ts"]))
    metrics = window_metrics(events)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run_available(metrics.writeStream.outputMode("update").foreachBatch(sink), os.path.join(root, "checkpoint"))
    return out


def stream_serving_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current 5-minute serving counts, error rate and mean latency from the streamed request log."""
    out = run(spark, tables_dir)
    rows = read_batches(spark, out)
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp, requests bigint, errors bigint, predictions bigint, "
                                         "error_rate double, mean_latency double")
    return latest_per_key(rows, ["window_start"]).select(
        "window_start", "requests", "errors", "predictions", "error_rate", "mean_latency")
