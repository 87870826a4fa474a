"""Feature jobs: derive engineered features, build the model-ready table, standardize, sample and shift."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.columns import missing
from cardlens.operators.correlation import pairwise_pearson
from cardlens.operators import features as fe
from cardlens.operators import quality as dq
from cardlens.plans.common import distinct_features, table
from cardlens.schema import BASE_FEATURES, FEATURES, LABEL
from cardlens.session import tables_workspace
from cardlens.sources.sinks import write_table

THRESHOLDS = ["spend_threshold", "balance_threshold"]


def ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 ratio, velocity, gap and interaction features of each customer."""
    df = distinct_features(spark, tables_dir)
    return fe.add_ratio_features(df).select("customer_id", "split", *fe.ratio_columns().keys())


def flag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four 0/1 flags with thresholds fitted on the training split only."""
    df = distinct_features(spark, tables_dir)
    spend, balance = fe.fitted_thresholds(df.where(F.col("split") == "train"))
    out = fe.add_flag_features(df, spend, balance)
    return out.select("customer_id", "split", "eligible_by_age", "high_spend_flag", "low_balance_flag",
                      "active_txn_flag", *THRESHOLDS)


def engineered_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customer_features as stored (copies kept) plus the 17 engineered columns.

    Flag thresholds are fitted on the distinct training rows.
    """
    stored = table(spark, tables_dir, "customer_features")
    train = distinct_features(spark, tables_dir).where(F.col("split") == "train")
    return fe.engineer(stored, train).drop(*THRESHOLDS)


# Validity rules of the model-ready table, in the order a rejected row reports them.
VALIDITY_RULES = [
    ("missing_value", lambda: reduce(lambda a, b: a | b, [missing(c) for c in BASE_FEATURES + [LABEL]])),
    ("age_out_of_range", lambda: ~F.col("age").between(18, 100)),
    ("gender_not_binary", lambda: ~F.col("gender").isin(0, 1)),
    ("target_not_binary", lambda: ~F.col(LABEL).isin(0, 1)),
    ("tenure_not_positive", lambda: ~(F.col("tenure_to_bank") > 0)),
    ("negative_loan_limit", lambda: ~(F.col("avg_loan_lmt") >= 0)),
    ("max_loan_below_avg", lambda: ~(F.col("max_loan_lmt") >= F.col("avg_loan_lmt"))),
]


def with_failed_rule(df: DataFrame) -> DataFrame:
    """Adds ``failed_rule``: the first validity rule the row breaks, null for a valid row."""
    expr = None
    for name, cond in VALIDITY_RULES:
        expr = F.when(cond(), F.lit(name)) if expr is None else expr.when(cond(), F.lit(name))
    return df.withColumn("failed_rule", expr)


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready rows: valid distinct customers with all 33 features and the label (no nulls)."""
    checked = with_failed_rule(distinct_features(spark, tables_dir))
    valid = checked.where(F.col("failed_rule").isNull()).drop("failed_rule")
    spend, balance = fe.fitted_thresholds(valid.where(F.col("split") == "train"))
    out = fe.add_flag_features(fe.add_ratio_features(valid), spend, balance)
    return out.select("customer_id", "split", *FEATURES, LABEL)


def feature_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the model-ready feature table, its quarantine and its quality report.

    Writes, under the workspace's ``features`` folder: ``quarantine`` (invalid
    rows with the rule they failed), ``feature_table`` partitioned by split,
    and ``quality_report`` (the full rule suite over the engineered table).
    Returns the written feature table.
    """
    out = tables_workspace(spark, tables_dir, "features")
    checked = with_failed_rule(distinct_features(spark, tables_dir))
    write_table(checked.where(F.col("failed_rule").isNotNull()), f"{out}/quarantine")
    write_table(feature_table(spark, tables_dir), f"{out}/feature_table", partition_by=["split"])
    write_table(dq.suite(engineered_table(spark, tables_dir)), f"{out}/quality_report")
    written = spark.read.parquet(f"{out}/feature_table")
    return written.select("customer_id", "split", *FEATURES, LABEL)


def standardize(df: DataFrame, fit_on: DataFrame, columns: list[str]) -> DataFrame:
    """z = (x - mean) / scale with the mean and population deviation of ``fit_on``; scale 1 when 0."""
    stats = fit_on.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                       *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)]).first()
    z = {}
    for i, c in enumerate(columns):
        mu, sigma = stats[f"m_{i}"], stats[f"s_{i}"]
        scale = sigma if sigma else 1.0
        z[c] = (F.col(c).cast("double") - F.lit(mu)) / F.lit(scale)
    return df.withColumns(z)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 33 features of the feature table as z-scores with training mean and population deviation."""
    ft = feature_table(spark, tables_dir)
    out = standardize(ft, ft.where(F.col("split") == "train"), FEATURES)
    return out.select("customer_id", "split", *FEATURES)


def sample_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each equally likely, repeatable.

    Rows are ordered by a seeded hash of the key, so the draw depends only on
    the keys and the seed, not on partitioning or row order.
    """
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key)).limit(n)


def baseline_sample(spark: SparkSession, tables_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    """A repeatable random sample of 500 validation customers for a small drift baseline."""
    valid = distinct_features(spark, tables_dir).where(F.col("split") == "valid")
    return sample_rows(valid, n, seed, "customer_id").select("customer_id", *BASE_FEATURES, LABEL)


# The first ten non-binary base features, which the stress test shifts.
SHIFTED = ["age", "tenure_to_bank", "avg_casa_this_m", "avg_bal_amt_6mtd_fcy_casa", "avg_bal_amt_ytd_fcy_casa",
           "cr_amt_mtd_fcy_casa", "dr_amt_mtd_fcy_casa", "cr_amt_qtd_fcy_casa", "dr_amt_qtd_fcy_casa",
           "avg_loan_lmt"]

_UNIT = float(2 ** 53)


def _uniform(key: str, j: int, draw: int, seed: int) -> F.Column:
    bits = F.xxhash64(F.col(key), F.lit(j), F.lit(draw), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return (bits.cast("double") + 0.5) / F.lit(_UNIT)


def normal_noise(key: str, j: int, seed: int) -> F.Column:
    """A standard normal draw per (key, column index, seed), by Box-Muller over two hashed uniforms."""
    u1, u2 = _uniform(key, j, 1, seed), _uniform(key, j, 2, seed)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def perturb(df: DataFrame, columns: list[str], strength: float, seed: int, key: str) -> DataFrame:
    """x -> x * strength + stddev_samp(x) * N(0, 1); null and NaN stay as they are."""
    stats = df.agg(*[F.stddev_samp(fe.clean(c)).alias(f"d{i}") for i, c in enumerate(columns)]).first()
    shifted = {}
    for i, c in enumerate(columns):
        d = stats[f"d{i}"]
        x = F.col(c).cast("double")
        noise = F.lit(d if d is not None else 0.0) * normal_noise(key, i, seed)
        shifted[c] = F.when(missing(c), x).otherwise(x * F.lit(strength) + noise)
    return df.withColumns(shifted)


def perturb_features(spark: SparkSession, tables_dir: str, strength: float = 2.5, seed: int = 42) -> DataFrame:
    """Shifted stand-in traffic: test rows with the first ten non-binary features scaled and noised."""
    test = distinct_features(spark, tables_dir).where(F.col("split") == "test")
    return perturb(test, SHIFTED, strength, seed, "customer_id").select(
        "customer_id", "split", *BASE_FEATURES, LABEL)


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct customers, base feature columns and target rate per split."""
    cf = table(spark, tables_dir, "customer_features")
    n_features = sum(1 for c in BASE_FEATURES if c in cf.columns)
    out = cf.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("distinct_customers"),
        F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("long").alias("positives"))
    return out.select("split", "rows", "distinct_customers", F.lit(n_features).cast("long").alias("feature_columns"),
                      "positives", (F.col("positives") / F.col("rows")).alias("target_rate"))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the 33 features on distinct training rows."""
    eng = engineered_table(spark, tables_dir).where(F.col("split") == "train").distinct()
    return pairwise_pearson(eng, FEATURES)

