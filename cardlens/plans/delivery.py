"""Loading customer records that arrive as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.sources.delimited import RECORD, load_csv
from cardlens.sources.sinks import write_table
from cardlens.sources.tables import schema_of, to_timestamps


def import_customers(spark: SparkSession, path: str, rejects: str) -> DataFrame:
    """Customer records of a CSV delivery: accepted ones with all values, rejected ones with their reason and key only.

    The texts of rejected records are written to the table at ``rejects``, for whoever sent them.
    """
    schema = schema_of("customer_master")
    loaded = to_timestamps(load_csv(spark, path, schema))
    write_table(loaded.where("reason is not null").select("customer_id", "reason", RECORD), rejects)
    accepted = F.col("reason").isNull()
    values = [F.when(accepted, F.col(c)).alias(c) for c in schema.names if c != "customer_id"]
    return loaded.select("customer_id", accepted.alias("accepted"), "reason", *values)
