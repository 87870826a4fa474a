"""Prediction captures: flatten the feature map, fix event times, drop redeliveries, keep the newest."""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.operators.ordering import positions
from cardlens.schema import FEATURES
from cardlens.sources.sinks import overwrite_partitions

# Client time text accepted as an event time: date, 'T' or space, time, up to six
# fractional digits, optional trailing 'Z'.
TS_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"

CAPTURE_COLUMNS = ["capture_id", "received_at", "event_time", *FEATURES, "prediction", "propensity_score",
                   "model_version"]

#: Columns of the capture log beside its features.
LOG_COLUMNS = ["capture_id", "received_at", "ts_text", "prediction", "propensity_score", "model_version", "day"]


def event_time(ts_text: str = "ts_text", fallback: str = "received_at") -> F.Column:
    """ts_text read as UTC when it is a valid calendar time in the accepted forms, else the fallback."""
    text = F.col(ts_text)
    norm = F.regexp_replace(F.regexp_replace(text, "Z$", ""), " ", "T")
    parsed = F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))
    valid = F.coalesce(text.rlike(TS_TEXT), F.lit(False))
    return F.coalesce(F.when(valid, parsed), F.col(fallback))


def flatten_captures(captures: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One typed column per feature (exact, case-sensitive key; missing gives null) and an event time."""
    cols = {f: F.try_element_at(F.col("features"), F.lit(f)).cast("double") for f in features}
    out = captures.withColumns(cols).withColumn("event_time", event_time())
    return out.select("capture_id", "received_at", "event_time", *features, "prediction", "propensity_score",
                      "model_version")


def first_deliveries(flat: DataFrame) -> DataFrame:
    """Each capture_id's row with the earliest received_at (redeliveries removed).

    Groups are one capture and its few redeliveries, so the per-id window is small.
    """
    w = Window.partitionBy("capture_id").orderBy(F.col("received_at").asc())
    return flat.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def newest(flat: DataFrame, n: int | None) -> DataFrame:
    """The n most recent rows by received_at, ties by higher capture_id (all rows when n is 0 or None)."""
    order = [F.col("received_at").desc(), F.col("capture_id").desc()]
    return flat.orderBy(*order).limit(n) if n else flat


def with_position(rows: DataFrame, bounded: bool = True) -> DataFrame:
    """position = 1 for the newest row, ties by higher capture_id.

    A retained window (``bounded``, at most n rows) is numbered by one window;
    an unbounded log is numbered with distributed running totals.
    """
    if not bounded:
        timed = rows.withColumn("_us", F.unix_micros("received_at"))
        return positions(timed, [], "_us", "capture_id").drop("_us")
    w = Window.orderBy(F.col("received_at").desc(), F.col("capture_id").desc())
    return rows.withColumn("position", F.row_number().over(w).cast("long"))


def log_column(key: str) -> str:
    """The capture log's column for a feature key.

    Keys may differ in case or spaces alone, or be named like another column; those get a checksum as suffix.
    """
    if re.fullmatch("[a-z][a-z0-9_]*", key) and key not in LOG_COLUMNS:
        return key
    return f"{re.sub('[^a-z0-9]+', '_', key.lower())}_{zlib.crc32(key.encode()):08x}"


def append_captures(batch: DataFrame, path: str) -> DataFrame:
    """Append captures to the log at ``path`` with one column for each key of their feature maps.

    The log is split by day of arrival; days that it already has are replaced, so a repeated batch adds nothing twice.
    Returns for each key (``feature``) the first day on which it appears in this batch and the number of such days.
    """
    dated = batch.withColumn("day", F.to_date("received_at"))
    keys = (dated.select("day", F.explode(F.map_keys("features")).alias("feature")).distinct()
            .groupBy("feature").agg(F.min("day").alias("first_day"), F.count(F.lit(1)).alias("batches")))
    names = sorted(r["feature"] for r in keys.select("feature").collect())
    values = [F.try_element_at("features", F.lit(k)).cast("double").alias(log_column(k)) for k in names]
    overwrite_partitions(dated.select(*[c for c in batch.columns if c != "features"], "day", *values), path, ["day"])
    return keys


def read_capture_log(spark: SparkSession, path: str) -> DataFrame:
    """The capture log with every column that any of its days has; null where a day lacks it."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def apply_retention(df: DataFrame, ts: str, max_rows: int | None = None, max_age: str | None = None,
                    key: str | None = None) -> DataFrame:
    """Keeps the newest ``max_rows`` rows by ``ts`` (ties by higher ``key``) and/or the rows within
    ``max_age`` (an interval such as '30 days') of the newest timestamp.  A row limit of 0 keeps none."""
    out = df
    if max_age:
        newest = df.agg(F.max(F.unix_micros(ts))).first()[0]
        if newest is not None:
            cutoff = F.timestamp_micros(F.lit(newest)) - F.expr(f"INTERVAL {max_age}")
            out = out.where(F.col(ts) >= cutoff)
    if max_rows is not None:
        if max_rows == 0:
            return out.limit(0)
        order = [F.col(ts).desc()] + ([F.col(key).desc()] if key else [])
        out = out.orderBy(*order).limit(max_rows)
    return out
