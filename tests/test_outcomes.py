"""Served predictions against outcomes, stored features and releases, held against DuckDB and the laws of a minimum."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.plans import outcomes, training
from cardlens.plans.features import feature_table, standardize
from cardlens.schema import FEATURES
from helpers import assert_frames_equal

WEEKLY = """
with served as (
    select distinct request_id, time_bucket(interval 7 days, ts, timestamp '1970-01-01') as window_start, ts, model_name,
        model_version, propensity_score as score, try_cast(trim(customer_id) as bigint) as customer_id
    from request_log where endpoint = '/predict' and status = 200 and propensity_score is not null
        and regexp_full_match(trim(customer_id), '[0-9]+')),
latest as (
    select * from served qualify row_number() over (
        partition by window_start, model_name, model_version, customer_id order by ts desc, request_id desc) = 1),
labelled as (select * from latest join (select distinct customer_id, target from customer_features) using (customer_id)),
pairs as (
    select a.window_start, a.model_name, a.model_version,
        avg(case when a.score > b.score then 1.0 when a.score = b.score then 0.5 else 0.0 end) as auc
    from labelled a join labelled b on a.window_start = b.window_start and a.model_name is not distinct from b.model_name
        and a.model_version is not distinct from b.model_version and a.target = 1 and b.target = 0
    group by all)
select l.window_start, l.model_name, l.model_version, count(*) as customers, sum(l.target)::bigint as positives,
    any_value(p.auc) as auc
from labelled l left join pairs p on l.window_start = p.window_start and l.model_name is not distinct from p.model_name
    and l.model_version is not distinct from p.model_version
group by all
"""


def test_production_performance(spark, sf001, duck):
    got = outcomes.production_performance(spark, sf001).toPandas()
    want = duck.execute(WEEKLY).df()
    assert len(want) > 3
    for frame in (got, want):
        frame["model_version"] = frame["model_version"].fillna("none")
        frame["model_name"] = frame["model_name"].fillna("none")
    assert_frames_equal(want, got, ["window_start", "model_name", "model_version"])
    known = got.dropna(subset=["auc", "valid_auc"])
    assert len(known) and (known["auc_drop"] == (known["auc"] < 0.95 * known["valid_auc"])).all()


def test_customer_numbers(spark):
    texts = spark.createDataFrame([(" 42\t",), ("007",), ("4 2",), ("-1",), ("x1",), ("",), (None,), ("9" * 30,)], "id string")
    assert [r[0] for r in texts.select(outcomes.customer_number(F.col("id"))).collect()] == [42, 7] + [None] * 6


def test_feature_skew(spark, sf001):
    rows = outcomes.serving_feature_skew(spark, sf001).collect()
    assert [r.feature for r in sorted(rows, key=lambda r: FEATURES.index(r.feature))] == FEATURES
    assert len({r.compared for r in rows}) == 1 and rows[0].compared > 0
    for r in rows:
        assert r.mismatched_customers <= r.mismatched <= r.compared
        assert r.mismatch_share == r.mismatched / r.compared and 0 <= r.mean_difference <= r.max_difference
        assert (r.max_difference > 0.01) == (r.mismatched > 0)


def test_tenures(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    # Made-up history: 1 serves until 2 is promoted; 2 is archived; 1 comes back and stays.
    events = [(1, "1", "Staging", day(1)), (2, "1", "Production", day(2)), (3, "2", "Production", day(5)),
              (4, "1", "Archived", day(5)), (5, "2", "Archived", day(7)), (6, "1", "Production", day(9)), (7, "3", "Staging", day(10))]
    table = spark.createDataFrame([(*e, "m") for e in events],
                                  "event_id long, version string, stage string, changed_at timestamp, model_name string")
    got = [tuple(r) for r in outcomes.tenures(table).orderBy("event_id").collect()]
    assert got == [(2, "1", day(2), day(5), False), (3, "2", day(5), day(7), False), (6, "1", day(9), None, True)]


def test_release_traffic(spark, sf001, duck):
    got = outcomes.release_report(spark, sf001).toPandas()
    duck.register("tenures", got[["event_id", "version", "promoted_at", "ended_at"]])
    want = duck.execute("""
        select t.event_id, count(r.ts) as requests, count(error_type) as errors, count(*) filter (status = 200) as predictions,
            count(*) filter (status = 200 and model_version is distinct from version) as other_version,
            min(r.ts) filter (status = 200 and model_version = version) as first_served_at,
            avg(propensity_score) filter (status = 200) as mean_score
        from tenures t left join (select distinct * from request_log where endpoint = '/predict') r
            on r.ts >= promoted_at and (ended_at is null or r.ts < ended_at)
        group by t.event_id""").df()
    assert want["requests"].sum() > 0
    assert_frames_equal(want, got, ["event_id"])


def test_logistic_coefficients_are_a_minimum(spark, sf001):
    found = {r.feature: r for r in training.logistic_coefficients(spark, sf001).collect()}
    assert set(found) == {*FEATURES, "intercept"} and found["intercept"].scale is None
    train = feature_table(spark, sf001).where("split = 'train'")
    rows = standardize(train, train, FEATURES).select(*FEATURES, "target").toPandas()
    weights = np.array([found[f].coefficient for f in FEATURES])
    z = rows[FEATURES].to_numpy(float)
    error = 1 / (1 + np.exp(-(z @ weights + found["intercept"].coefficient))) - rows["target"]
    assert error.sum() == pytest.approx(0, abs=1e-6)
    assert np.abs(error.to_numpy() @ z + weights).max() < 1e-6
