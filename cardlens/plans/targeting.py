"""Targeting jobs: who are each model version's best prospects, and how do they differ from everyone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import gender_label
from cardlens.functions.columns import finite_or_null
from cardlens.operators import targeting as tg
from cardlens.plans.common import table
from cardlens.schema import CHAMPION_MODEL, MODEL_GROUP
from cardlens.session import tables_workspace
from cardlens.sources.sinks import write_table

M = MODEL_GROUP


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null scores (redelivered copies are identical)."""
    s = table(spark, tables_dir, "model_scores").where(F.col("propensity_score").isNotNull())
    return s.select(*M, "customer_id", "propensity_score").distinct()


def top_prospects(spark: SparkSession, tables_dir: str, rate: float = 0.10) -> DataFrame:
    """The top 10% of customers by score per model version, ties by ascending customer_id."""
    top = tg.top_fraction(_scores(spark, tables_dir), M, "propensity_score", "customer_id", rate)
    return top.select(*M, "customer_id", "propensity_score", "rank")


def score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, scored rows and mean, minimum and maximum score per model version."""
    s = table(spark, tables_dir, "model_scores").select(*M, "customer_id", "propensity_score").distinct()
    return tg.score_summary(s, M, "propensity_score")


def gender_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw gender codes and words mapped to Female, Male or null."""
    m = table(spark, tables_dir, "customer_master")
    return m.select("customer_id", gender_label("gender").alias("gender_label"))


def active_loan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active loan products per customer from the loan limit and the disbursed amount."""
    m = table(spark, tables_dir, "customer_master")
    return m.select("customer_id", tg.active_loans().alias("num_active_loans"))


def _with_master(top: DataFrame, master: DataFrame) -> DataFrame:
    return top.join(master, "customer_id", "left")


def _category_counts(top_master: DataFrame) -> DataFrame:
    cats = top_master.select(*M, F.explode(F.array(
        F.struct(F.lit("gender").alias("category"), gender_label("gender").alias("value")),
        F.struct(F.lit("num_active_loans").alias("category"),
                 F.when(F.col("_in_master"), tg.active_loans().cast("string")).alias("value")),
    )).alias("_c")).select(*M, "_c.category", "_c.value")
    return cats.groupBy(*M, "category", "value").agg(F.count(F.lit(1)).alias("customers"))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top prospects per gender label and per active-loan count, for each model version."""
    master = table(spark, tables_dir, "customer_master").withColumn("_in_master", F.lit(True))
    return _category_counts(_with_master(top_prospects(spark, tables_dir), master))


def _feature_histogram(top_master: DataFrame) -> DataFrame:
    long = top_master.select(*M, F.explode(F.array(
        F.struct(F.lit("age").alias("column"), finite_or_null("age").alias("v"), F.lit(20).alias("bins")),
        F.struct(F.lit("avg_casa_this_m").alias("column"), finite_or_null("avg_casa_this_m").alias("v"),
                 F.lit(30).alias("bins")),
    )).alias("_x")).select(*M, "_x.column", "_x.v", "_x.bins")
    return tg.equal_width_histogram(long, M + ["column"], "v", F.col("bins"))


def feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histograms of age (20 bins) and CASA balance (30 bins) among top prospects."""
    master = table(spark, tables_dir, "customer_master")
    return _feature_histogram(_with_master(top_prospects(spark, tables_dir), master))


def _profile(rows: DataFrame) -> DataFrame:
    label = gender_label("gender")
    top = F.col("_top")
    means = {
        "mean_age": finite_or_null("age"),
        "mean_casa": finite_or_null("avg_casa_this_m"),
        "mean_loan_limit": finite_or_null("avg_loan_lmt"),
        "mean_score": finite_or_null("propensity_score"),
    }
    aggs = []
    for name, value in means.items():
        aggs += [F.avg(F.when(top, value)).alias(f"{name}__top"), F.avg(value).alias(f"{name}__all")]
    aggs += [tg.male_share(label, top).alias("male_share__top"), tg.male_share(label).alias("male_share__all")]
    wide = rows.groupBy(*M).agg(*aggs)
    order = ["mean_age", "male_share", "mean_casa", "mean_loan_limit", "mean_score"]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}__top").alias("top_segment"),
                 F.col(f"{m}__all").alias("all_customers")) for m in order]))
    return wide.select(*M, stacked.alias("_m")).select(*M, "_m.metric", "_m.top_segment", "_m.all_customers")


def prospect_profiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each version's top 10% against all its scored customers.

    Writes the top-prospect table, its category counts and its histograms to
    the workspace, then profiles from the written top-prospect table.
    """
    out = tables_workspace(spark, tables_dir, "targeting")
    write_table(top_prospects(spark, tables_dir), f"{out}/top_prospects")
    top = spark.read.parquet(f"{out}/top_prospects")
    master = table(spark, tables_dir, "customer_master").withColumn("_in_master", F.lit(True))
    top_master = _with_master(top, master)
    write_table(_category_counts(top_master), f"{out}/category_counts")
    write_table(_feature_histogram(top_master), f"{out}/feature_histogram")
    flagged = _scores(spark, tables_dir).join(
        top.select(*M, "customer_id", F.lit(True).alias("_top")), M + ["customer_id"], "left")
    flagged = flagged.withColumn("_top", F.coalesce(F.col("_top"), F.lit(False)))
    return _profile(flagged.join(master, "customer_id", "left"))


def attach_scores(spark: SparkSession, tables_dir: str, model_name: str = CHAMPION_MODEL,
                  model_version: str = "4") -> DataFrame:
    """The raw customer table with one model version's score and scoring time, by key."""
    master = table(spark, tables_dir, "customer_master")
    scores = (table(spark, tables_dir, "model_scores")
              .where((F.col("model_name") == model_name) & (F.col("model_version") == model_version))
              .select("customer_id", "propensity_score", "scored_at").distinct())
    return master.join(scores, "customer_id", "left").select(*master.columns, "propensity_score", "scored_at")


def branch_uptake(spark: SparkSession, tables_dir: str, model_name: str = CHAMPION_MODEL,
                  model_version: str = "4") -> DataFrame:
    """Customers, card uptake and mean score of each branch; one branch may hold most customers.

    Partial aggregates before the shuffle keep a large branch from loading one task.  NaN scores count as missing.
    """
    master = table(spark, tables_dir, "customer_master").select("customer_id", "branch_code")
    labels = table(spark, tables_dir, "customer_features").select("customer_id", "target", F.lit(1).alias("known")).distinct()
    scores = (table(spark, tables_dir, "model_scores")
              .where((F.col("model_name") == model_name) & (F.col("model_version") == model_version))
              .select("customer_id", F.nanvl("propensity_score", F.lit(None).cast("double")).alias("score")).distinct())
    rows = master.join(labels, "customer_id", "left").join(scores, "customer_id", "left")
    return rows.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("customers"), F.count("known").alias("labelled"), F.avg("target").alias("uptake_rate"),
        F.count("score").alias("scored"), F.avg("score").alias("mean_score"))


def segment_uptake(spark: SparkSession, tables_dir: str, model_name: str = CHAMPION_MODEL,
                   model_version: str = "4") -> DataFrame:
    """Card uptake and scores by customer segment: customers, labelled customers, uptake rate, mean score.

    Grouping by segment is an aggregation with map-side partial counts, so a
    segment or branch holding most customers does not load one task.
    """
    master = table(spark, tables_dir, "customer_master").select("customer_id", "segment")
    labels = table(spark, tables_dir, "customer_features").select("customer_id", "target").distinct()
    scores = (table(spark, tables_dir, "model_scores")
              .where((F.col("model_name") == model_name) & (F.col("model_version") == model_version))
              .select("customer_id", "propensity_score").distinct())
    rows = master.join(labels, "customer_id", "left").join(scores, "customer_id", "left")
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count("target").alias("labelled"),
        F.avg("target").alias("uptake_rate"), F.avg("propensity_score").alias("mean_score"),
        F.count("propensity_score").alias("scored"))
