"""Drift-monitoring jobs: the capture log, the baseline, per-feature drift tests and the dataset verdict.

The baseline is the distinct validation rows of customer_features; the
current window is the 500 most recent captures in arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import finite, missing
from cardlens.operators import drift as dr
from cardlens.plans.common import distinct_features, table
from cardlens.schema import BASE_FEATURES, CHAMPION_MODEL
from cardlens.session import materialize, tables_workspace
from cardlens.sources import captures as cp
from cardlens.sources.sinks import overwrite_partitions, write_table
from cardlens.sources.tables import read_if_written

WINDOW = 500
RETENTION = 20_000
MIN_SAMPLES = 100
FEATURE = dr.FEATURE


def flatten_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every capture (redeliveries included) with its 33 feature columns and event time."""
    return cp.flatten_captures(table(spark, tables_dir, "prediction_captures"))


def deduplicated_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.first_deliveries(flatten_captures(spark, tables_dir))


def recent_captures(spark: SparkSession, tables_dir: str, n: int | None = WINDOW) -> DataFrame:
    """The n most recent captures in arrival order, with position 1 for the newest."""
    rows = cp.newest(deduplicated_captures(spark, tables_dir), n)
    return cp.with_position(rows, bounded=bool(n)).select("position", *cp.CAPTURE_COLUMNS)


def capture_log(spark: SparkSession, tables_dir: str, retention: int = RETENTION) -> DataFrame:
    """The capture log: redeliveries removed and only the newest ``retention`` captures kept."""
    if retention == 0:
        return deduplicated_captures(spark, tables_dir).limit(0)
    return cp.newest(deduplicated_captures(spark, tables_dir), retention)


def baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid-split feature rows, persisted: the drift tests read them several times."""
    return distinct_features(spark, tables_dir).where(F.col("split") == "valid").persist()


def current_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 500 captures, written to the checkpoint folder (a bounded table reused by every test)."""
    return materialize(cp.newest(deduplicated_captures(spark, tables_dir), WINDOW))


def _features(b: DataFrame, c: DataFrame) -> list[str]:
    return dr.comparable_names(b, c)


def comparable_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the baseline and the flattened captures, their types and which ones drift analysis compares."""
    rows = dr.comparable_columns(table(spark, tables_dir, "customer_features"), flatten_captures(spark, tables_dir))
    return spark.createDataFrame(
        [(r["column"], r["baseline_type"], r["current_type"], r["comparable"], r["type_changed"]) for r in rows],
        "column string, baseline_type string, current_type string, comparable boolean, type_changed boolean")


def _readiness(b_rows: int, c_rows: int, min_samples: int = MIN_SAMPLES) -> tuple[bool, str | None]:
    if b_rows == 0:
        return False, "no_baseline"
    if c_rows < min_samples:
        return False, "too_few_samples"
    return True, None


def drift_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refuse analysis without a baseline or with too few captures in the window."""
    b_rows, c_rows = baseline(spark, tables_dir).count(), current_window(spark, tables_dir).count()
    ready, reason = _readiness(b_rows, c_rows)
    return spark.createDataFrame([(b_rows, c_rows, ready, reason)],
                                 "baseline_rows bigint, current_rows bigint, ready boolean, reason string")


def _tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, c = baseline(spark, tables_dir), current_window(spark, tables_dir)
    return dr.all_tests(b, c, _features(b, c))


def drift_ks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test per comparable feature."""
    t = _tests(spark, tables_dir)
    return t.select(FEATURE, "statistic", "p_value", (F.col("p_value") < dr.P_VALUE_THRESHOLD).alias("drift"),
                    "n_baseline", "n_current")


def drift_wasserstein(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised Wasserstein distance per comparable feature."""
    t = _tests(spark, tables_dir)
    return t.select(FEATURE, F.col("wasserstein").alias("score"),
                    (F.col("wasserstein") >= dr.DISTANCE_THRESHOLD).alias("drift"), "n_baseline", "n_current")


def drift_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of current category counts against baseline shares (at most 5 values)."""
    t = _tests(spark, tables_dir).where(F.col("k") <= 5)
    return t.select(FEATURE, F.col("chi_statistic").alias("statistic"), "dof", F.col("chi_p_value").alias("p_value"),
                    (F.col("chi_p_value") < dr.P_VALUE_THRESHOLD).alias("drift"))


def drift_z_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled two-proportion z-test for features with at most two values."""
    t = _tests(spark, tables_dir).where(F.col("k") <= 2)
    return t.select(FEATURE, "z", F.col("z_p_value").alias("p_value"),
                    (F.col("z_p_value") < dr.P_VALUE_THRESHOLD).alias("drift"))


def drift_jensen_shannon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jensen-Shannon distance of category shares for features with at most 5 values."""
    t = _tests(spark, tables_dir).where(F.col("k") <= 5)
    return t.select(FEATURE, F.col("js_distance").alias("distance"),
                    (F.col("js_distance") >= dr.DISTANCE_THRESHOLD).alias("drift"))


def _feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.choose_test(_tests(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test picked for each comparable feature, with its score, threshold and verdict."""
    return _feature_drift(spark, tables_dir).select(FEATURE, "test", "score", "threshold", "drift")


def dataset_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share, count and names of drifted features, every score, and both sample sizes."""
    return dr.dataset_summary(_feature_drift(spark, tables_dir))


def missing_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of null or NaN values per comparable feature on both sides."""
    b, c = baseline(spark, tables_dir), current_window(spark, tables_dir)
    return dr.missing_ratio(b, c, _features(b, c))


def compare_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histograms of both sides on 10 shared equal-width bins per comparable feature."""
    b, c = baseline(spark, tables_dir), current_window(spark, tables_dir)
    return dr.shared_histograms(b, c, _features(b, c))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each comparable feature in the baseline and in the current window."""
    b, c = baseline(spark, tables_dir), current_window(spark, tables_dir)
    feats = _features(b, c)
    return dr.profile(b, feats, "baseline").unionByName(dr.profile(c, feats, "current"))


RESULT_SCHEMA = ("status string, drift_detected boolean, drift_share double, drifted_count bigint, "
                 "total_features bigint, drifted_features array<string>, drift_scores map<string,double>, "
                 "baseline_rows bigint, current_rows bigint")


def analyse(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame | None]:
    """The one-row drift result and, when ready, the per-feature rows."""
    b, c = baseline(spark, tables_dir), current_window(spark, tables_dir)
    b_rows, c_rows = b.count(), c.count()
    ready, _ = _readiness(b_rows, c_rows)
    if not ready:
        row = spark.createDataFrame([("not_ready", None, None, None, None, None, None, b_rows, c_rows)], RESULT_SCHEMA)
        return row, None
    per = dr.choose_test(dr.all_tests(b, c, _features(b, c))).persist()
    summary = dr.dataset_summary(per).select(F.lit("ok").alias("status"), "*")
    return summary, per


def drift_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the 500 newest captures with the validation baseline and give the dataset verdict.

    Appends the result to the drift history (keyed by analysis time), writes the
    per-feature results, and appends the drift gauges.
    """
    summary, per = analyse(spark, tables_dir)
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = at.strftime("%Y%m%dT%H%M%S%f")
    root = tables_workspace(spark, tables_dir, "drift")
    stamped = summary.withColumn("analysed_at", F.lit(at).cast("timestamp")).withColumn("analysis_id", F.lit(stamp))
    write_table(stamped, f"{root}/history", mode="append", partition_by=["analysis_id"])
    if per is not None:
        write_table(per.select(FEATURE, "test", "score", "threshold", "drift").withColumn("analysis_id", F.lit(stamp)),
                    f"{root}/features", mode="append", partition_by=["analysis_id"])
        gauges = summary.select(F.lit(at).cast("timestamp").alias("scraped_at"), F.explode(F.array(
            F.struct(F.lit("drift_detected").alias("metric"), F.col("drift_detected").cast("double").alias("value")),
            F.struct(F.lit("drift_score").alias("metric"), F.col("drift_share").alias("value")),
            F.struct(F.lit("drifted_features_count").alias("metric"),
                     F.col("drifted_count").cast("double").alias("value")))).alias("g")).select("scraped_at", "g.*")
        write_table(gauges, f"{root}/gauges", mode="append")
    return spark.read.parquet(f"{root}/history").where(F.col("analysis_id") == stamp).select(
        *[f.split(" ")[0] for f in RESULT_SCHEMA.split(", ")])


def monitor_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline size and columns, captured rows and capture times, and readiness."""
    b = baseline(spark, tables_dir)
    log = capture_log(spark, tables_dir)
    b_rows = b.count()
    n_cols = len(dr.comparable_names(table(spark, tables_dir, "customer_features"), flatten_captures(spark, tables_dir)))
    c_rows = current_window(spark, tables_dir).count()
    ready, _ = _readiness(b_rows, c_rows)
    stats = log.agg(F.count(F.lit(1)).alias("captured_rows"), F.min("received_at").alias("first_capture_at"),
                    F.max("received_at").alias("last_capture_at"))
    return stats.select(F.lit(b_rows > 0).alias("baseline_loaded"), F.lit(b_rows).cast("long").alias("baseline_rows"),
                        F.lit(n_cols).cast("long").alias("baseline_columns"), F.col("captured_rows").cast("long"),
                        "first_capture_at", "last_capture_at", F.lit(ready).alias("ready"))


def snapshot_baseline(spark: SparkSession, tables_dir: str, model_name: str = CHAMPION_MODEL,
                      model_version: str = "4") -> DataFrame:
    """Save validation features with a model version's scores as the drift baseline, with metadata.

    An empty baseline is refused.  The baseline replaces the previous one whole
    and a one-row metadata table is written beside it; the re-read baseline is returned.
    """
    scores = (table(spark, tables_dir, "model_scores")
              .where((F.col("model_name") == model_name) & (F.col("model_version") == model_version))
              .select("customer_id", "propensity_score").distinct())
    snap = baseline(spark, tables_dir).select("customer_id", *BASE_FEATURES).join(scores, "customer_id", "left")
    return write_baseline(spark, tables_dir, snap, model_name, model_version, "validation rows scored by the serving model")


def write_baseline(spark: SparkSession, tables_dir: str, snap: DataFrame, model_name: str, model_version: str,
                   description: str) -> DataFrame:
    """Replace the stored baseline and its one-row metadata table; returns the baseline as read back."""
    snap = snap.persist()
    rows = snap.count()
    if rows == 0:
        raise ValueError("refusing to write an empty drift baseline")
    root = tables_workspace(spark, tables_dir, "baseline")
    write_table(snap, f"{root}/table")
    meta = spark.createDataFrame(
        [(description, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), rows, BASE_FEATURES, model_name,
          model_version)],
        "description string, created_at timestamp, samples bigint, features array<string>, model_name string, "
        "model_version string")
    write_table(meta, f"{root}/metadata")
    return spark.read.parquet(f"{root}/table")


def drift_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly 0/1 drift verdict of each comparable feature over the whole capture history.

    Windows are 7 days of event time aligned to the epoch; windows with fewer
    than 100 captures are left out.
    """
    return timeline_tests(spark, tables_dir).select(
        "window_start", FEATURE, "test", "score", F.coalesce(F.col("drift"), F.lit(False)).cast("long").alias("drifted"))


def weekly_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    caps = deduplicated_captures(spark, tables_dir)
    caps = caps.withColumn("window_start", F.window("event_time", "7 days").start)
    sizes = caps.groupBy("window_start").agg(F.count(F.lit(1)).alias("_n"))
    return caps.join(sizes.where(F.col("_n") >= MIN_SAMPLES), "window_start").drop("_n").persist()


def timeline_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = baseline(spark, tables_dir)
    caps = weekly_captures(spark, tables_dir)
    return dr.choose_test(dr.all_tests(b, caps, _features(b, caps), by=["window_start"]))


def retrain_decision_from(summary_row, threshold: float = 0.1, force: bool = False,
                          dry_run: bool = False) -> tuple[bool, str]:
    if summary_row["status"] != "ok":
        return False, "not_ready"
    share, detected = summary_row["drift_share"], summary_row["drift_detected"]
    if dry_run:
        return False, "dry_run"
    if force:
        return True, "forced"
    if detected:
        return True, "drift_detected"
    if share is not None and share >= threshold:
        return True, "share_over_threshold"
    return False, "no_drift"


def retrain_decision(spark: SparkSession, tables_dir: str, threshold: float = 0.1, force: bool = False,
                     dry_run: bool = False) -> DataFrame:
    """Decide retraining from the current drift result, with force and dry-run switches."""
    summary, _ = analyse(spark, tables_dir)
    row = summary.first()
    retrain, reason = retrain_decision_from(row, threshold, force, dry_run)
    return spark.createDataFrame([(row["drift_share"], row["drift_detected"], retrain, reason)],
                                 "drift_share double, drift_detected boolean, retrain boolean, reason string")


def _daily_windows(captures: DataFrame) -> DataFrame:
    """The ``WINDOW`` newest captures before each daily analysis at 02:00, in the column ``analysed_at``.

    Days without a new capture have no analysis.  Each day is first cut to its own newest captures, which Spark does
    before the shuffle; only the sizes of the days, one row each, are looked at in one place.
    """
    newest_first = [F.col("received_at").desc(), F.col("capture_id").desc()]
    day = F.date_trunc("day", F.col("received_at") - F.expr("INTERVAL 2 HOURS")) + F.expr("INTERVAL 26 HOURS")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(*newest_first))
    daily = materialize(captures.withColumn("day", day).withColumn("_rank", rank).where(F.col("_rank") <= WINDOW).drop("_rank"))
    sizes = [(r["day"], r["n"]) for r in daily.groupBy(F.unix_micros("day").alias("day")).agg(
        F.count(F.lit(1)).alias("n")).orderBy("day").collect()]
    needed = []
    for i, (analysed_at, _) in enumerate(sizes):
        have = 0
        while i >= 0 and have < WINDOW:
            needed.append((analysed_at, sizes[i][0]))
            have, i = have + sizes[i][1], i - 1
    pairs = captures.sparkSession.createDataFrame(needed, "at bigint, _day bigint")
    rows = daily.join(pairs, F.unix_micros("day") == F.col("_day")).withColumn("analysed_at", F.timestamp_micros("at"))
    rank = F.row_number().over(Window.partitionBy("analysed_at").orderBy(*newest_first))
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= WINDOW).drop("_rank", "at", "_day", "day")


def drift_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily drift analyses over the whole capture history, stored by time and listed newest first.

    Each analysis compares the baseline with the 500 newest captures received before it.  Analyses without a baseline
    or with under 100 captures leave no report; running a time again replaces its report.
    """
    b = baseline(spark, tables_dir)
    current = materialize(_daily_windows(deduplicated_captures(spark, tables_dir)))
    tests = dr.choose_test(dr.all_tests(b, current, _features(b, current), by=["analysed_at"]))
    reports = (dr.dataset_summary(tests, ["analysed_at"])
               .where((F.col("current_rows") >= MIN_SAMPLES) & (F.col("baseline_rows") > 0)))
    path = tables_workspace(spark, tables_dir, "drift", "daily")
    stamped = reports.withColumn("report", F.date_format("analysed_at", "yyyyMMdd'T'HHmm"))
    overwrite_partitions(stamped, path, ["report"])
    stored = spark.read.schema(stamped.schema).parquet(path).drop("report")
    position = F.row_number().over(Window.orderBy(F.col("analysed_at").desc())).cast("long")
    return stored.select(position.alias("position"), *stored.columns)


def drift_report(spark: SparkSession, tables_dir: str, analysed_at: dt.datetime) -> DataFrame:
    """The stored daily report of one analysis time (UTC); only its partition is read."""
    stored = spark.read.parquet(tables_workspace(spark, tables_dir, "drift", "daily"))
    return stored.where(F.col("report") == analysed_at.strftime("%Y%m%dT%H%M")).drop("report")


def baseline_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, mean, deviation and range of each feature of the stored baseline, beside its metadata.

    Where no baseline is stored yet, one is taken first.
    """
    root = tables_workspace(spark, tables_dir, "baseline")
    stored = read_if_written(spark, f"{root}/metadata")
    snap = snapshot_baseline(spark, tables_dir) if stored is None else spark.read.parquet(f"{root}/table")
    meta = spark.read.parquet(f"{root}/metadata").first()
    stats = [F.struct(
        F.lit(name).alias("feature"), F.lit(i).cast("long").alias("position"), F.count_if(missing(name)).alias("missing"),
        *(f(F.when(finite(name), F.col(name).cast("double"))).alias(label)
          for label, f in [("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max)]))
        for i, name in enumerate(meta["features"], 1)]
    return snap.agg(F.array(*stats).alias("rows")).select(F.inline("rows")).select(
        "*", *(F.lit(meta[c]).alias(c) for c in ("description", "created_at", "samples", "model_name", "model_version")))


def append_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the captures of each day to a log with one column per feature key, and report how each column is filled."""
    captures = table(spark, tables_dir, "prediction_captures")
    path = tables_workspace(spark, tables_dir, "captures")
    keys = cp.append_captures(captures, path)
    log = cp.read_capture_log(spark, path)
    columns = [(r["feature"], r["first_day"], r["batches"], cp.log_column(r["feature"])) for r in keys.collect()]
    filled = [F.struct(F.lit(key).alias("feature"), F.lit(day).alias("first_day"), F.lit(n).cast("long").alias("batches"),
                       F.count(F.lit(1)).alias("rows"), F.count_if(~missing(column)).alias("filled"))
              for key, day, n, column in columns]
    if not filled:
        return spark.createDataFrame([], "feature string, first_day date, batches bigint, rows bigint, filled bigint")
    return log.agg(F.array(*filled).alias("rows")).select(F.inline("rows"))


def capture_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures received per hour and model version after redeliveries are removed (the drift store's intake)."""
    caps = deduplicated_captures(spark, tables_dir)
    out = caps.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "model_version").agg(
        F.count(F.lit(1)).alias("captures"), F.count("propensity_score").alias("scored_captures"),
        F.avg("propensity_score").alias("mean_score"))
    return out
