"""Quality rules on small odd tables and telemetry arithmetic on hand-made samples."""

import datetime as dt

from pyspark.sql import functions as F

from cardlens.operators import quality as dq
from cardlens.operators import telemetry as tm


def test_rules_on_odd_rows(spark):
    rows = [(20.0, 1, 5.0, 3.0), (150.0, 2, 1.0, 3.0), (None, 0, float("nan"), 1.0), (30.0, None, 2.0, 2.0),
            (30.0, None, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "age double, gender bigint, max_loan_lmt double, avg_loan_lmt double")
    rep = {(r.check, r.column): r for r in dq.report(df, dq.missing_rules(["age", "gender"])
                                                      + dq.predicate_rules()).collect()}
    assert rep[("no_missing", "age")].violations == 1 and not rep[("no_missing", "age")].passed
    assert rep[("predicate", "max_loan_ge_avg")].violations == 2
    rng = {r.column: r for r in dq.report(df, dq.range_rules({"age": (18, 100, True)})).collect()}
    assert rng["age"].violations == 1 and rng["age"].observed == 20.0
    dup = dq.duplicates_report(df, ["age", "gender", "max_loan_lmt", "avg_loan_lmt"]).first()
    assert dup.violations == 1
    dom = {r.column: r for r in dq.domain_report(df, ["gender"], []).collect()}
    assert dom["gender"].violations == 1 and dom["gender"].observed == 3.0


def test_counter_increase_with_reset(spark):
    t0 = dt.datetime(2026, 6, 1, 0, 0, 0)
    rows = [("a", t0, 145.0), ("a", t0 + dt.timedelta(seconds=10), 147.0), ("a", t0 + dt.timedelta(seconds=20), 150.0),
            ("b", t0, 10.0), ("b", t0 + dt.timedelta(seconds=10), 2.0), ("c", t0, 1.0)]
    df = spark.createDataFrame(rows, "s string, ts timestamp, v double")
    got = {r.s: r for r in tm.counter_increase(df, ["s"], "ts", "v", "1 day").collect()}
    assert got["a"].increase == 5.0 and abs(got["a"].rate - 0.25) < 1e-12
    assert got["b"].increase == 2.0 and "c" not in got


def test_bucket_quantile_and_bands(spark):
    bounds = tm.LATENCY_BOUNDS
    df = spark.createDataFrame([(x,) for x in [0.005] * 50 + [0.07] * 45 + [3.0] * 4 + [20.0]], "v double")
    wide = tm.cumulative_buckets(df, [], "v", bounds)
    r = wide.select(tm.bucket_quantile(0.5, bounds).alias("p50"), tm.bucket_quantile(0.99, bounds).alias("p99"),
                    tm.bucket_quantile(1.0, bounds).alias("p100")).first()
    assert abs(r.p50 - 0.01) < 1e-12
    assert abs(r.p99 - (2.0 + 3.0 * (99 - 95) / 4)) < 1e-12
    assert r.p100 == 10.0
    b = spark.createDataFrame([(None,), (0.5,), (1.0,), (0.2,)], "m double").select(
        tm.band(F.col("m"), 0.5, 1.0).alias("b"))
    assert [x.b for x in b.collect()] == [None, "yellow", "red", "green"]


def test_long_form_reports_equal_wide_rules(spark, sf001):
    from cardlens.plans.features import engineered_table
    from cardlens.schema import FEATURES, LABEL, NON_BINARY_FEATURES
    eng = engineered_table(spark, sf001).persist()
    pairs = [(dq.missing_report(eng, FEATURES + [LABEL]), dq.report(eng, dq.missing_rules(FEATURES + [LABEL]))),
             (dq.skew_report(eng, NON_BINARY_FEATURES), dq.report(eng, dq.skew_rules(NON_BINARY_FEATURES))),
             (dq.label_correlation_report(eng, FEATURES), dq.report(eng, dq.label_correlation_rules(FEATURES)))]
    for long, wide in pairs:
        a = {(r.check, r.column): r for r in long.collect()}
        b = {(r.check, r.column): r for r in wide.collect()}
        assert a.keys() == b.keys()
        for key, r in a.items():
            q = b[key]
            assert r.violations == q.violations and r.passed == q.passed
            assert (r.observed is None) == (q.observed is None)
            assert r.observed is None or abs(r.observed - q.observed) <= 1e-9 * max(1.0, abs(q.observed))


def test_missing_report_on_empty_table(spark):
    empty = spark.createDataFrame([], "a double")
    rows = {r.check: r for r in dq.missing_report(empty, ["a"]).collect()}
    assert rows["no_missing"].observed is None and not rows["no_missing"].passed
    assert not rows["missing_rate"].passed and rows["missing_rate"].violations == 0
