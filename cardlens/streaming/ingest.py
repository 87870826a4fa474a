"""Capture ingestion as a stream: flatten, drop redeliveries, append to the log, keep the newest 20,000.

Of each capture's deliveries the log keeps the one received first, in
whatever order they are read.  The log is bounded by retention, so each
micro-batch rewrites it whole as version ``batch_id`` from the previous
version and the new captures; replaying a batch rewrites the same version.

When each capture first arrived is kept in a table of its own, 16 bytes for
each.  So a late redelivery of a capture that has left the log is known as
one, and doesn't bring it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.plans.monitoring import RETENTION
from cardlens.sources import captures as cp
from cardlens.streaming.common import read_batches, run_available, stream_root, table_stream, write_batch


def run(spark: SparkSession, tables_dir: str, source: str | None = None, max_files: int | None = None,
        retention: int = RETENTION) -> str:
    root = stream_root(spark, "capture_ingest", source or tables_dir)
    log, arrivals = os.path.join(root, "log"), os.path.join(root, "arrivals")
    caps = table_stream(spark, source or tables_dir, "prediction_captures", max_files)
    flat = cp.flatten_captures(caps)

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev, seen = (None if t is None else t.where(F.col("batch_id") < batch_id) for t in (read_batches(spark, log), read_batches(spark, arrivals)))
        rows = cp.first_deliveries(batch)
        if seen is not None:
            known = seen.groupBy("capture_id").agg(F.min("received_at").alias("_known"))
            rows = rows.join(known, "capture_id", "left").where(F.col("_known").isNull() | (F.col("received_at") < F.col("_known"))).drop("_known")
        rows = rows.persist()
        write_batch(rows.select("capture_id", "received_at"), arrivals, batch_id)
        last = None if prev is None else prev.agg(F.max("batch_id")).first()[0]
        both = rows if last is None else prev.where(F.col("batch_id") == last).drop("batch_id").unionByName(rows)
        write_batch(cp.newest(cp.first_deliveries(both), retention) if retention else rows.limit(0), log, batch_id)
        rows.unpersist()

    run_available(flat.writeStream.foreachBatch(merge), os.path.join(root, "checkpoint"))
    return log


def capture_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture log after ingesting every posted capture: redeliveries dropped, newest 20,000 kept."""
    log = run(spark, tables_dir)
    rows = read_batches(spark, log)
    if rows is None:
        return cp.flatten_captures(spark.createDataFrame([], "capture_id bigint, received_at timestamp, "
                                   "ts_text string, features map<string,double>, prediction double, "
                                   "propensity_score double, model_version string"))
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == last).select(*cp.CAPTURE_COLUMNS)
