"""Streams equal their batch results for any batch split, and restarts neither lose nor repeat rows."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from cardlens.sources import captures as cp
from cardlens.sources.tables import read_table
from cardlens.streaming import ingest
from helpers import assert_frames_equal


def _split_copy(spark, src_dir, name, order_col, parts, dest):
    """Copy a table as ``parts`` files in ``order_col`` order, one per micro-batch.

    Streams read files by age, and tasks may finish in any order, so the files get rising times.
    """
    out = os.path.join(dest, f"{name}.parquet")
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.parquet(out)
    for i, file in enumerate(_files(out)):
        os.utime(os.path.join(out, file), (1_700_000_000 + i, 1_700_000_000 + i))
    return out


def _files(path):
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def test_capture_ingest_stream_equals_batch_and_replay_is_idempotent(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    _split_copy(spark, sf001, "prediction_captures", "received_at", 3, src)
    log = ingest.run(spark, sf001, source=src, max_files=1, retention=300)
    again = ingest.run(spark, sf001, source=src, max_files=1, retention=300)
    assert log == again
    rows = spark.read.parquet(log)
    last = rows.agg(F.max("batch_id")).first()[0]
    got = rows.where(F.col("batch_id") == last).select("capture_id", "received_at").toPandas()
    flat = cp.first_deliveries(cp.flatten_captures(read_table(spark, sf001, "prediction_captures")))
    expected = cp.newest(flat, 300).select("capture_id", "received_at").toPandas()
    assert_frames_equal(expected, got, ["capture_id"])


def test_late_redelivery_brings_no_expired_capture_back(spark):
    """Made-up captures: the first one leaves a log of two rows and is then delivered again."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    schema = ("capture_id bigint, received_at timestamp_ntz, ts_text string, features map<string,double>, prediction double, "
              "propensity_score double, model_version string")
    for batch in ([(1, 1), (2, 2)], [(3, 3)], [(1, 4)]):
        rows = [(i, dt.datetime(2026, 6, day), None, {"age": 40.0}, 0.0, 0.1, "4") for i, day in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(src, "prediction_captures.parquet"))
        log = spark.read.parquet(ingest.run(spark, src, source=src, max_files=1, retention=2))
    last = log.where(F.col("batch_id") == log.agg(F.max("batch_id")).first()[0])
    assert {r.capture_id for r in last.collect()} == {2, 3}
