"""Inputs shared by several jobs, derived from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.schema import SCORE_GROUP
from cardlens.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def distinct_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customer_features with exported copies removed.

    Copies share customer_id and are identical, so ``distinct`` (grouping on
    the columns, NaN equal to NaN) removes them without per-column buffers.
    """
    return table(spark, tables_dir, "customer_features").distinct()


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null scores joined to each customer's split and target.

    The join shuffles both sides on customer_id; removing redelivered score
    copies afterwards reuses that partitioning instead of shuffling again.
    Copies are identical, so a plain ``distinct`` (a hash aggregate on the
    grouping keys, no buffers) removes them.
    Scores of customers without a feature row are left out.
    """
    labels = table(spark, tables_dir, "customer_features").select("customer_id", "split", "target").distinct()
    scores = (table(spark, tables_dir, "model_scores")
              .where(F.col("propensity_score").isNotNull())
              .select("customer_id", "model_name", "model_version", "propensity_score"))
    joined = scores.join(labels, "customer_id")
    return joined.distinct().select(*SCORE_GROUP, "customer_id", "propensity_score", "target")
