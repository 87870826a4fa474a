"""What decisions and outages mean for customers: changed decisions, fair selection, requests lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import gender_label
from cardlens.functions.columns import finite
from cardlens.operators.ordering import join_groups, nearest_rows
from cardlens.plans.common import table
from cardlens.plans.targeting import top_prospects
from cardlens.plans.telemetry import request_log
from cardlens.schema import CHAMPION_MODEL, MODEL_GROUP


def _stripped(name: str) -> Column:
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def decision_changes(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """How often customers get another card decision at their next scoring, by the versions that made the two.

    Requests whose customer_id is not a plain whole number can't be followed and are left out.
    """
    log = request_log(spark, tables_dir, "ts", "endpoint", "status", "model_name", "model_version", "propensity_score", "customer_id")
    scored = log.where((F.col("endpoint") == "/predict") & (F.col("status") == 200) & (F.col("model_name") == CHAMPION_MODEL)
                       & finite("propensity_score") & _stripped("customer_id").rlike(r"^[0-9]+$"))
    scored = scored.select("request_id", "ts", F.col("model_version").alias("from_version"), "propensity_score",
                           _stripped("customer_id").cast("decimal(38,0)").alias("customer"))
    following = F.struct(F.col("from_version").alias("version"), F.col("propensity_score").alias("score"))
    pairs = nearest_rows(scored, ["customer"], "ts", "request_id", {"next": (F.lit(True), following)}, after=True, span="hour").where("next is not null")
    before, after = F.col("propensity_score") >= threshold, F.col("next.score") >= threshold
    return pairs.groupBy("from_version", F.col("next.version").alias("to_version")).agg(
        F.count("*").alias("pairs"), F.count_if(~before & after).alias("to_yes"), F.count_if(before & ~after).alias("to_no"),
        F.count_distinct(F.when(before != after, F.col("customer"))).alias("customers"),
        (F.count_if(before != after) / F.count("*")).alias("change_share"),
        F.avg(F.abs(F.col("next.score") - F.col("propensity_score"))).alias("mean_abs_change"))


def selection_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each version's top prospects favour a gender or age group, and find later card holders equally well.

    ``impact_ratio`` compares a group's selection rate with that of the attribute's largest known group.
    """
    version = list(MODEL_GROUP)
    scored = (table(spark, tables_dir, "model_scores").where("propensity_score is not null").select(*version, "customer_id").distinct())
    chosen = top_prospects(spark, tables_dir).select(*version, "customer_id", F.lit(1).alias("selected"))
    holders = table(spark, tables_dir, "customer_features").groupBy("customer_id").agg(F.max("target").alias("target"))
    decade = F.when(F.col("age").between(18, 100), (F.floor(F.col("age") / 10) * 10).cast("string"))
    people = table(spark, tables_dir, "customer_master").select("customer_id", gender_label("gender").alias("gender"), decade.alias("age"))
    rows = scored.join(chosen, [*version, "customer_id"], "left").join(holders, "customer_id", "left").join(people, "customer_id", "left")
    values = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ("gender", "age"))))
    holder, selected = F.coalesce(F.col("target") == 1, F.lit(False)), F.col("selected").isNotNull()
    groups = rows.select(*version, holder.alias("holder"), selected.alias("chosen"), values.alias("a")).groupBy(
        *version, F.col("a.attribute").alias("attribute"), F.col("a.value").alias("value")).agg(
        F.count("*").alias("customers"), F.count_if("chosen").alias("selected"), F.count_if("holder").alias("positives"),
        F.count_if(F.col("holder") & F.col("chosen")).alias("captured"))
    groups = groups.withColumns({"selection_rate": F.col("selected") / F.col("customers"), "capture_rate": F.try_divide("captured", "positives")})
    largest = groups.where("value is not null").groupBy(*version, "attribute").agg(
        F.min(F.struct(-F.col("customers"), "value", "selection_rate"))["selection_rate"].alias("usual"))
    return join_groups(groups, largest, [*version, "attribute"], "left").select(
        *version, "attribute", "value", "customers", "selected", "selection_rate", "positives", "captured", "capture_rate",
        F.try_divide("selection_rate", "usual").alias("impact_ratio"))


def outage_report(spark: SparkSession, tables_dir: str, least: int = 3) -> DataFrame:
    """Each unbroken run of ``least`` or more failed predictions: when, whom it hit, and the model versions around it."""
    log = request_log(spark, tables_dir, "ts", "endpoint", "status", "error_type", "model_version", "customer_id").where("endpoint = '/predict'")
    works, served = F.col("status") < 500, F.col("status") == 200
    version = F.struct(F.col("model_version").alias("name"))
    rows = nearest_rows(log, [], "ts", "request_id", {"last_answer": (works, F.struct("ts", "request_id")), "version_before": (served, version)})
    rows = nearest_rows(rows, [], "ts", "request_id", {"recovered_at": (works, F.col("ts")), "version_after": (served, version)}, after=True)
    customer = _stripped("customer_id")
    runs = rows.where(~works).groupBy("last_answer").agg(
        F.min(F.struct("ts", "request_id")).alias("first"), F.max("ts").alias("last_failure_at"), F.min("recovered_at").alias("recovered_at"),
        F.count("*").alias("requests"), F.count_distinct(F.when(customer != "", customer)).alias("customers"),
        F.array_sort(F.collect_set("error_type")).alias("error_types"),
        F.any_value("version_before")["name"].alias("version_before"), F.any_value("version_after")["name"].alias("version_after"))
    return runs.where(F.col("requests") >= least).select(
        F.col("first.request_id").alias("first_request_id"), F.col("first.ts").alias("started_at"), "last_failure_at", "recovered_at",
        "requests", "customers", "error_types", "version_before", "version_after")
