"""Decision changes, fairness and outages against SQL, and runs that cross minutes."""

import pytest
from pyspark.sql import functions as F

from cardlens.operators.ordering import nearest_rows
from cardlens.plans.sql import load


def test_nearest_rows_look_past_empty_minutes(spark):
    rows = [(g, 37 * i, i, i % 5 == 0) for g in ("a", None) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, s long, id long, ok boolean").withColumn("ts", F.timestamp_seconds("s"))
    before = nearest_rows(df, ["g"], "ts", "id", {"found": (F.col("ok"), F.col("id"))})
    both = nearest_rows(before, ["g"], "ts", "id", {"later": (F.col("ok"), F.col("id"))}, after=True).collect()
    assert len(both) == 80
    for r in both:
        assert r.found == ((r.id - 1) // 5 * 5 if r.id else None) and r.later == (r.id // 5 * 5 + 5 if r.id < 35 else None)
