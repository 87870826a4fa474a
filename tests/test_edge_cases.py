"""Results where a group is null, a feature is absent, a release is late or a version is small."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cardlens.functions.columns import erfc
from cardlens.operators import correlation, drift, evaluation, ordering, targeting, telemetry
from cardlens.sources import captures


def test_running_totals_keep_null_groups_in_any_number_of_buckets(spark):
    rows = spark.createDataFrame([(g, float(v), 1) for g in (None, "a") for v in range(40)], "g string, v double, n int")
    one, many = (sorted(map(str, ordering.running_totals(rows, ["g"], "v", ["n"], buckets=b, with_next=True)
                            .select("g", "v", "n", "cum_n", "next_v").collect())) for b in (1, 7))
    assert len(one) == 80 and one == many


@pytest.mark.parametrize("n", [11, 91, 171, 1001])
def test_whole_ranks_are_exact(spark, n):
    counts = spark.range(n).select((F.col("id") / 3).alias("v"), F.lit(1).alias("c"))
    found = {r["prob"]: r["quantile"] for r in ordering.exact_quantiles(counts, [], "v", "c", [0.3, 0.7]).collect()}
    assert found == {p: (n - 1) // 10 * k / 3 for p, k in ((0.3, 3), (0.7, 7))}


def test_correlation_with_a_constant_is_null(spark):
    rows = spark.createDataFrame([(0.1, float(i), -2.0 * i) for i in range(30)], ["same", "up", "down"])
    found = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in
             correlation.pairwise_pearson(rows, ["same", "up", "down"]).collect()}
    assert found["same", "up"] is None and found["same", "same"] is None
    assert abs(found["up", "down"] + 1) < 1e-12


def test_category_tests_without_current_values_are_null(spark):
    counts = spark.createDataFrame([("f", 0.0, 5, 0), ("f", 1.0, 5, 0)], "feature string, value double, nb long, nc long")
    stats = spark.createDataFrame([("f", 10, 0, 2, 1.0)], "feature string, n_baseline long, n_current long, k long, vmax double")
    row = drift.category_tests(counts, stats).first()
    assert row["chi_statistic"] is None and row["chi_p_value"] is None and row["js_distance"] is None


def test_release_long_after_the_last_request(spark):
    day = lambda d: dt.datetime(2026, 1, 1) + dt.timedelta(days=d)
    events = spark.createDataFrame([(1, "1", day(0)), (2, "2", day(2)), (3, "3", day(30))], "event_id long, version string, changed_at timestamp")
    requests = spark.createDataFrame([(day(1),), (day(3),)], "ts timestamp")
    assert [r["serving_version"] for r in telemetry.asof_stage(events, requests).orderBy("ts").collect()] == ["1", "2"]


def test_share_of_nobody_is_null(spark):
    row = spark.createDataFrame([("Male", False)], ["g", "top"]).agg(targeting.male_share(F.col("g"), F.col("top")).alias("s")).first()
    assert row["s"] is None


def test_erfc_is_exact_to_double_precision(spark):
    values = [-3.0, -0.4, 0.0, 0.1, 1.0, 2.4999, 2.5, 4.0, 6.0]
    rows = spark.createDataFrame([(v,) for v in values], ["x"]).select("x", erfc("x").alias("e")).collect()
    assert all(abs(r["e"] - math.erfc(r["x"])) <= 1e-11 * math.erfc(r["x"]) for r in rows)


def test_first_delivery_wins_in_any_order(spark):
    at = lambda s: dt.datetime(2026, 1, 1, 0, 0, s)
    rows = spark.createDataFrame([(1, at(9)), (1, at(3)), (2, at(5))], "capture_id long, received_at timestamp")
    assert sorted((r[0], r[1]) for r in captures.first_deliveries(rows).collect()) == [(1, at(3)), (2, at(5))]


def test_quantiles_of_scraped_buckets(spark):
    inf = float("inf")
    rows = [("a", 1.0, 50.0), ("a", 2.0, 40.0), ("a", 4.0, 90.0), ("a", inf, 100.0), ("b", 1.0, 0.0), ("b", inf, 0.0), ("c", 1.0, 5.0)]
    counts = spark.createDataFrame(rows, "g string, bound double, count double")
    found = {r["g"]: tuple(r)[1:] for r in telemetry.scraped_quantiles(counts, ["g"], {"p50": 0.5, "p70": 0.7, "p99": 0.99}).collect()}
    assert found == {"a": (100.0, 1.0, 3.0, 4.0), "b": (0.0, 0.0, 0.0, 0.0)}


def test_histogram_values_lie_within_their_reported_edges(spark):
    values = spark.range(45).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    bins = targeting.equal_width_histogram(values, ["g"], "v", 20).collect()
    for b in bins:
        assert b["count"] == sum(b.lower <= v < b.upper or (b.bin == 19 and v == 44) for v in range(45)), b
    assert len(bins) == 20 and sum(b["count"] for b in bins) == 45


def test_a_null_group_has_all_metrics(spark):
    rows = [(g, i, i / 50, int(i % 3 == 0 or i > 40)) for g in (None, "a") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, customer_id long, propensity_score double, target long")
    first, second = (tuple(r)[1:] for r in evaluation.evaluate(df, ["g"]).collect())
    assert first == second and None not in first
