"""Data-quality jobs over the engineered feature table.

Each check reports rows of (check, column, observed, violations, passed).
The engineered table is customer_features as stored (copies kept) plus the
17 engineered columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import quality as dq
from cardlens.plans import features
from cardlens.plans.common import table
from cardlens.schema import BINARY_FEATURES, FEATURES, FLAG_FEATURES, INTERACTION_FEATURES, LABEL, NON_BINARY_FEATURES
from cardlens.session import tables_workspace
from cardlens.sources.sinks import write_table


def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns, 33 numeric features, the label and at least one row."""
    return dq.schema_report(features.engineered_table(spark, tables_dir))


def check_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing (null or NaN) counts per feature and label against the zero and 10% limits."""
    return dq.missing_report(features.engineered_table(spark, tables_dir), FEATURES + [LABEL])


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary features and the label hold only 0 and 1."""
    return dq.domain_report(features.engineered_table(spark, tables_dir), BINARY_FEATURES + [LABEL], FLAG_FEATURES + [LABEL])


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds on age, loan limits, ratios, loan gap, tenure, spend velocity and momentum."""
    return dq.report(features.engineered_table(spark, tables_dir), dq.range_rules())


def check_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-wise rules across columns, such as maximum loan limit at least the average limit."""
    return dq.report(features.engineered_table(spark, tables_dir), dq.predicate_rules())


def check_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label's positive rate lies between 1% and 99%."""
    return dq.report(table(spark, tables_dir, "customer_features"), dq.class_balance_rule())


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating an earlier row in all feature and label columns."""
    return dq.duplicates_report(features.engineered_table(spark, tables_dir), FEATURES + [LABEL])


def check_degenerate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constant non-binary features and all-zero interaction terms."""
    return dq.degenerate_report(features.engineered_table(spark, tables_dir), NON_BINARY_FEATURES, INTERACTION_FEATURES)


def check_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute bias-adjusted skewness of each non-binary feature under 1000."""
    return dq.skew_report(features.engineered_table(spark, tables_dir), NON_BINARY_FEATURES)


def label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the label, which must exceed -1."""
    return dq.label_correlation_report(features.engineered_table(spark, tables_dir), FEATURES)


def conditional_target_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rate among rows where each flag is 1."""
    return dq.conditional_target_rate(features.engineered_table(spark, tables_dir))


def split_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and valid share their columns and have target rates less than 0.05 apart."""
    return dq.split_consistency_report(features.engineered_table(spark, tables_dir))


def data_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole rule suite in one report; writes it to the workspace and returns the written rows."""
    path = tables_workspace(spark, tables_dir, "quality", "report")
    write_table(dq.suite(features.engineered_table(spark, tables_dir)), path)
    return spark.read.parquet(path)
