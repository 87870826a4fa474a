"""Request parsing, validation, coercion and capture flattening on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from cardlens.sources import captures as cp


def test_event_time_forms_and_fallback(spark):
    received = dt.datetime(2026, 6, 1, 12, 0, 0)
    texts = ["2026-06-01T10:00:00.123456", "2026-06-01 10:00:00", "2026-06-01T10:00:00Z", "2026-02-30T10:00:00",
             "junk", "", None, "2026-06-01T10:00:00.1234567"]
    df = spark.createDataFrame([(t, received) for t in texts], "ts_text string, received_at timestamp")
    got = [r.t for r in df.select(cp.event_time().alias("t")).collect()]
    assert got[0] == dt.datetime(2026, 6, 1, 10, 0, 0, 123456)
    assert got[1] == got[2] == dt.datetime(2026, 6, 1, 10, 0, 0)
    assert all(t == received for t in got[3:])


def test_first_delivery_and_newest(spark):
    t = dt.datetime(2026, 6, 1)
    rows = [(1, t + dt.timedelta(seconds=5)), (1, t + dt.timedelta(seconds=1)), (2, t + dt.timedelta(seconds=3)),
            (3, t + dt.timedelta(seconds=3)), (4, t)]
    df = spark.createDataFrame(rows, "capture_id bigint, received_at timestamp")
    first = cp.first_deliveries(df)
    assert {r.capture_id: r.received_at for r in first.collect()}[1] == t + dt.timedelta(seconds=1)
    newest = cp.with_position(cp.newest(first, 2)).orderBy("position").collect()
    assert [r.capture_id for r in newest] == [3, 2]
    assert F is not None


def test_append_with_missing_columns_and_retention(spark, tmp_path):
    t, path = dt.datetime(2026, 6, 1), str(tmp_path / "log")
    schema = "capture_id bigint, received_at timestamp, prediction double, features map<string,double>"
    first = spark.createDataFrame([(1, t, 0.5, {"age": 30.0, "Age": 31.0, "day": 2.0})], schema)
    second = spark.createDataFrame([(2, t + dt.timedelta(days=40), None, {"new key": 4.0, "age": None})], schema)
    cp.append_captures(first, path)
    keys = {r.feature: (r.first_day, r.batches) for r in cp.append_captures(second, path).collect()}
    assert keys == {"new key": (dt.date(2026, 7, 11), 1), "age": (dt.date(2026, 7, 11), 1)}
    cp.append_captures(second, path)
    both = cp.read_capture_log(spark, path)
    rows = {r.capture_id: r for r in both.collect()}
    assert both.count() == 2 and rows[1].age == 30.0 and rows[2].age is None and rows[1].prediction == 0.5
    column = cp.log_column
    assert len({column(k) for k in ("age", "Age", "age ", "day")} | {"day"}) == 5
    assert rows[1][column("Age")] == 31.0 and rows[1][column("day")] == 2.0 and rows[1][column("new key")] is None
    assert rows[2][column("new key")] == 4.0
    assert cp.apply_retention(both, "received_at", max_age="30 days").count() == 1
    assert cp.apply_retention(both, "received_at", max_rows=0).count() == 0
    assert cp.apply_retention(both, "received_at", max_rows=1, key="capture_id").first().capture_id == 2


def test_csv_reader_turns_nan_into_null(spark, tmp_path):
    from cardlens.sources.tables import read_csv
    path = tmp_path / "t.csv"
    path.write_text("a,b\n1,NaN\n2,3.5\n")
    rows = read_csv(spark, str(path)).orderBy("a").collect()
    assert rows[0].b is None and rows[1].b == 3.5
