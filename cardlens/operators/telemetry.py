"""Serving telemetry as aggregations over event tables: windowed counts and rates, cumulative
histograms with interpolated quantiles, reset-aware counter increases, last gauge values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import labels_text

# Request-latency histogram bounds in seconds, as exposed by the scoring service.
LATENCY_BOUNDS = ["0.01", "0.05", "0.1", "0.5", "1.0", "2.0", "5.0", "10.0", "+Inf"]
# Served-score histogram bounds.
SCORE_BOUNDS = ["0.0", "0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9", "1.0", "+Inf"]


def window_start(ts: str, duration: str, slide: str | None = None) -> Column:
    """Start of the tumbling (or sliding) window [start, start + duration) aligned to the epoch."""
    w = F.window(ts, duration, slide) if slide else F.window(ts, duration)
    return w.start


def _bound_value(le: str) -> float:
    return float("inf") if le == "+Inf" else float(le)


def cumulative_buckets(df: DataFrame, by: Sequence[str], value: str, bounds: Sequence[str]) -> DataFrame:
    """Wide cumulative counts: one column per bound with rows whose value <= bound ('+Inf' counts all),
    plus the sum and count of the values; one aggregation pass."""
    aggs = []
    for i, le in enumerate(bounds):
        cond = F.lit(True) if le == "+Inf" else (F.col(value) <= F.lit(_bound_value(le)))
        aggs.append(F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(f"_b{i}"))
    aggs += [F.sum(value).alias("_sum"), F.count(value).alias("_count")]
    return df.groupBy(*by).agg(*aggs)


def stack_buckets(wide: DataFrame, by: Sequence[str], bounds: Sequence[str]) -> DataFrame:
    """One row per bound: le, bucket_count, and the group's sum and count."""
    rows = F.array(*[F.struct(F.lit(le).alias("le"), F.col(f"_b{i}").alias("bucket_count"))
                     for i, le in enumerate(bounds)])
    return wide.select(*by, F.explode(rows).alias("_r"), "_sum", "_count").select(
        *by, "_r.le", "_r.bucket_count", "_sum", "_count")


def bucket_quantile(q: float, bounds: Sequence[str]) -> Column:
    """Interpolated quantile from wide cumulative columns _b0.._bN (the last one '+Inf').

    rank = q * total; the first bound whose count reaches the rank is
    interpolated from the previous bound (0 and 0 for the first); a '+Inf'
    bound gives the last finite bound; no data gives 0.
    """
    total = F.col(f"_b{len(bounds) - 1}")
    rank = F.lit(q) * total
    last_finite = _bound_value(bounds[-2])
    expr = F.when(total == 0, F.lit(0.0))
    for i, le in enumerate(bounds):
        c1 = F.col(f"_b{i}")
        if le == "+Inf":
            value = F.lit(last_finite)
        else:
            b1 = F.lit(_bound_value(le))
            b0 = F.lit(0.0) if i == 0 else F.lit(_bound_value(bounds[i - 1]))
            c0 = F.lit(0).cast("long") if i == 0 else F.col(f"_b{i - 1}")
            value = b0 + (b1 - b0) * F.try_divide(rank - c0, c1 - c0)
        expr = expr.when(c1 >= rank, value)
    return expr


def counter_increase(samples: DataFrame, series: Sequence[str], ts: str, value: str, window: str) -> DataFrame:
    """Increase and per-second rate of cumulative counters per series and window, allowing resets.

    Consecutive samples add (next - previous), or next after a drop (a process
    restart).  Windows with one sample are left out; nothing is extrapolated.
    Each window partition holds one series over one window, a bounded group.
    """
    keys = list(series) + ["window_start"]
    s = samples.withColumn("window_start", window_start(ts, window))
    w = Window.partitionBy(*keys).orderBy(ts)
    prev = F.lag(value).over(w)
    step = F.when(prev.isNull(), F.lit(None).cast("double")).when(F.col(value) >= prev, F.col(value) - prev) \
        .otherwise(F.col(value))
    s = s.withColumn("_step", step)
    agg = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples"), F.sum("_step").alias("increase"),
                               F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    secs = F.unix_micros("_last") - F.unix_micros("_first")
    agg = agg.where(F.col("samples") >= 2)
    return agg.select(*keys, "samples", F.col("increase").cast("double"),
                      F.try_divide(F.col("increase"), secs / 1e6).alias("rate"))


def scraped_quantiles(counts: DataFrame, by: Sequence[str], quantiles: dict[str, float]) -> DataFrame:
    """Interpolated quantiles per group from cumulative bucket counts (``bound``, ``count``), whatever bounds occur.

    A count below that of a smaller bound is raised to it.  Groups need an infinite and a finite bound.  Each window
    spans one group's bounds, a handful of rows.
    """
    group = Window.partitionBy(*by)
    upto = group.orderBy("bound")
    infinite = F.col("bound") == F.lit(float("inf"))
    rows = counts.withColumn("count", F.max("count").over(upto)).withColumns({
        "_low": F.coalesce(F.lag("bound").over(upto), F.lit(0.0)), "_before": F.coalesce(F.lag("count").over(upto), F.lit(0.0)),
        "requests": F.max(F.when(infinite, F.col("count"))).over(group), "_last": F.max(F.when(~infinite, F.col("bound"))).over(group)})
    rows = rows.where("requests is not null and _last is not null")

    def quantile(q: float) -> Column:
        rank = F.col("requests") * q
        inside = F.col("_low") + (F.col("bound") - F.col("_low")) * F.try_divide(rank - F.col("_before"), F.col("count") - F.col("_before"))
        value = F.when(F.col("requests") == 0, 0.0).when(infinite, F.col("_last")).otherwise(inside)
        return F.min_by(value, F.when(F.col("count") >= rank, F.col("bound")))

    return rows.groupBy(*by, "requests").agg(*[quantile(q).alias(name) for name, q in quantiles.items()])


def with_series_text(samples: DataFrame) -> DataFrame:
    return samples.withColumn("labels_text", labels_text("labels"))


def last_value(df: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """The value at the latest timestamp per key, ties by the larger value."""
    best = df.groupBy(*keys).agg(F.max(F.struct(F.col(ts), F.col(value))).alias("_l"))
    return best.select(*keys, F.col(f"_l.{ts}").alias(ts), F.col(f"_l.{value}").alias(value))


def band(metric: Column, yellow: float, red: float) -> Column:
    """'green', 'yellow' or 'red' with inclusive lower bounds; null for a null metric."""
    return (F.when(metric.isNull(), F.lit(None).cast("string")).when(metric >= red, "red")
            .when(metric >= yellow, "yellow").otherwise("green"))


def asof_stage(events: DataFrame, requests: DataFrame, ts: str = "ts", bucket: str = "1 day") -> DataFrame:
    """Adds ``serving_version``: the version of the latest event at or before each request time.

    Event validity intervals [changed_at, next changed_at) are cut into
    day-sized pieces, so the range join becomes an equi-join on the day plus
    a range filter; nothing is compared pairwise across the whole table.
    The latest event has no end, so it is compared directly.  The requests are
    read once, and the intervals come from a window over the event log, a
    registry of releases that stays small.
    """
    latest = events.orderBy(F.col("changed_at").desc(), F.col("event_id").desc()).select(F.unix_micros("changed_at"), "version").first()
    if latest is None:
        return requests.withColumn("serving_version", F.lit(None).cast("string"))
    until = F.lead("changed_at").over(Window.orderBy("changed_at", "event_id"))
    iv = events.select("version", "changed_at", until.alias("_end")).where("changed_at < _end")
    day = F.expr(f"INTERVAL {bucket}")
    iv = iv.withColumn("_day", F.explode(F.sequence(F.date_trunc("day", "changed_at"), F.date_trunc("day", "_end"), day)))
    r = requests.withColumn("_day", F.date_trunc("day", ts))
    cond = (r["_day"] == iv["_day"]) & (iv["changed_at"] <= r[ts]) & (r[ts] < iv["_end"])
    serving = F.when(r[ts] >= F.timestamp_micros(F.lit(latest[0])), F.lit(latest[1])).otherwise(iv["version"])
    return r.join(iv, cond, "left").select(*[r[c] for c in requests.columns], serving.alias("serving_version"))
