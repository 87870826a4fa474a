"""Readers for the card-propensity tables, with declared schemas.

Timestamps are stored naive (UTC wall clock).  They are read as
``timestamp_ntz`` and turned into ``timestamp`` values in the session time
zone, which the jobs pin to UTC.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.schema import BASE_FEATURES
from cardlens.session import use_utc

_BASE_DDL = ", ".join(
    f"{name} {'bigint' if name in ('age', 'gender') else 'double'}" for name in BASE_FEATURES
)

# Declared schemas of the stored tables.
SCHEMAS: dict[str, str] = {
    "customer_master": (
        "customer_id bigint, gender string, age bigint, branch_code string, segment string, "
        "avg_casa_this_m double, avg_loan_lmt double, max_loan_dsbr_amt double, updated_at timestamp_ntz"
    ),
    "customer_features": f"customer_id bigint, split string, {_BASE_DDL}, target bigint",
    "model_scores": (
        "customer_id bigint, model_name string, model_version string, propensity_score double, "
        "scored_at timestamp_ntz"
    ),
    "scoring_requests": "request_id bigint, received_at timestamp_ntz, source string, body string",
    "request_log": (
        "request_id bigint, ts timestamp_ntz, instance string, method string, endpoint string, "
        "status bigint, error_type string, latency_seconds double, model_name string, "
        "model_version string, propensity_score double, customer_id string"
    ),
    "prediction_captures": (
        "capture_id bigint, received_at timestamp_ntz, ts_text string, features map<string,double>, "
        "prediction double, propensity_score double, model_version string"
    ),
    "metric_samples": (
        "instance string, metric string, labels map<string,string>, scraped_at timestamp_ntz, value double"
    ),
    "model_stage_events": (
        "event_id bigint, model_name string, version string, stage string, changed_at timestamp_ntz, "
        "actor string, note string"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def to_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``timestamp_ntz`` column to ``timestamp`` (session zone, UTC)."""
    casts = {f.name: F.col(f.name).cast("timestamp")
             for f in df.schema.fields if f.dataType.typeName() == "timestamp_ntz"}
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return to_timestamps(reader.parquet(table_path(tables_dir, name)))


def read_csv(spark: SparkSession, path: str, name: str | None = None, nan_to_null: bool = True) -> DataFrame:
    """Scan a CSV with a header: declared schema for a known table, else inferred types.

    With ``nan_to_null`` a NaN in any double column becomes null.
    """
    use_utc(spark)
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema_of(name)) if name in SCHEMAS else reader.option("inferSchema", "true")
    df = to_timestamps(reader.csv(path))
    if nan_to_null:
        doubles = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
        df = df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles}) if doubles else df
    return df


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder of parquet files of one table as a stream, in file order."""
    use_utc(spark)
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return to_timestamps(reader.parquet(path))


def read_if_written(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet; a failed read is an error."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.format(format).load(path)
