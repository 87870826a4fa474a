"""Running totals and exact order statistics over sorted data, without one-task windows.

A window ordered over a whole group moves that group to one task.  When a
group is larger than one task should order, the helpers cut it into ordered
range buckets from approximate quantile edges, total each bucket, add the
totals of the preceding buckets, and finish with a window partitioned by
``(group, bucket)``.  The result is exact; only the bucket boundaries are
approximate, so a hot group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ALL = "_all_rows"
_EDGES = "_edges"
_BUCKET = "_bucket"


def _group_cols(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    by = list(by)
    if by:
        return df, by
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on group keys in which a null key matches a null key, as in ``groupBy``."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])


# Largest group that one task orders by itself; larger groups are cut into range buckets of this size.
ROWS_PER_TASK = 1_000_000


def ranges_needed(df: DataFrame, keys: Sequence[str]) -> int:
    """Ranges of at most about ``ROWS_PER_TASK`` rows that the largest group has to be cut into."""
    largest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    return max(1, -(-largest // ROWS_PER_TASK))


def split_ranges(df: DataFrame, keys: Sequence[str], order: str, ranges: int, name: str = _BUCKET) -> DataFrame:
    """Adds the number of the range that a row's ``order`` value falls in; equal values share one."""
    if ranges <= 1:
        return df.withColumn(name, F.lit(0))
    probs = [i / ranges for i in range(1, ranges)]
    edges = df.groupBy(*keys).agg(F.percentile_approx(order, probs, 10000).alias(_EDGES))
    return join_groups(df, edges, keys).withColumn(name, F.size(F.filter(_EDGES, lambda e: e < F.col(order)))).drop(_EDGES)


def running_totals(df: DataFrame, by: Sequence[str], order: str, measures: Sequence[str],
                   descending: bool = False, buckets: int | None = None, prefix: str = "cum_",
                   with_next: bool = False, peers: bool = False) -> DataFrame:
    """Adds ``cum_<m>``: the sum of ``m`` over the rows of the same ``by`` group
    whose ``order`` value comes before or equals this row's.

    ``order`` values must be distinct within a group (aggregate ties first) and
    not null.  With ``peers`` they may repeat: equal values share one total, and
    ``peer_<m>`` holds the sum over them alone.  With ``with_next`` a ``next_<order>`` column holds the following
    value in that order (null on the last row).

    Unless ``buckets`` is given, one count of the largest group decides the
    plan: groups up to ``ROWS_PER_TASK`` rows are ordered by a window per
    group; larger ones are cut into ceil(rows / ROWS_PER_TASK) range buckets.
    """
    df, keys = _group_cols(df, by)
    buckets = buckets or ranges_needed(df, keys)
    ordering = F.col(order).desc() if descending else F.col(order).asc()
    if buckets <= 1:
        w = Window.partitionBy(*keys).orderBy(ordering)
        upto = (w.rangeBetween if peers else w.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
        out = df.withColumns({f"{prefix}{m}": F.sum(m).over(upto) for m in measures})
        if peers:
            out = out.withColumns({f"peer_{m}": F.sum(m).over(w.rangeBetween(0, 0)) for m in measures})
        if with_next:
            out = out.withColumn(f"next_{order}", F.lead(order).over(w))
        return out if by else out.drop(_ALL)
    rows = split_ranges(df, keys, order, buckets)
    if descending:
        rows = rows.withColumn(_BUCKET, -F.col(_BUCKET))

    first = F.max(order) if descending else F.min(order)
    totals = rows.groupBy(*keys, _BUCKET).agg(
        *[F.sum(m).alias(m) for m in measures], first.alias("_first"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, _BUCKET,
        *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_off_{m}") for m in measures],
        F.lead("_first").over(Window.partitionBy(*keys).orderBy(_BUCKET)).alias("_next_first"),
    )
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(ordering)
    upto = (inside.rangeBetween if peers else inside.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    if peers:
        rows = rows.withColumns({f"peer_{m}": F.sum(m).over(inside.rangeBetween(0, 0)) for m in measures})
    out = join_groups(rows, offsets, keys + [_BUCKET]).withColumns(
        {f"{prefix}{m}": F.col(f"_off_{m}") + F.sum(m).over(upto) for m in measures})
    if with_next:
        out = out.withColumn(f"next_{order}", F.coalesce(F.lead(order).over(inside), F.col("_next_first")))
    drop = [_BUCKET, "_next_first"] + [f"_off_{m}" for m in measures] + ([] if by else [_ALL])
    return out.drop(*drop)


def value_at_ranks(cum: DataFrame, by: Sequence[str], value: str, weight: str,
                   targets: DataFrame, rank: str = "rank") -> DataFrame:
    """Looks up the value at 0-based ascending rank ``rank`` for each target row.

    ``cum`` holds distinct ``value`` per group with ``weight`` rows and an
    inclusive ascending running total ``cum_<weight>``.  ``targets`` holds the
    group keys and ranks; a range condition on top of the group equi-join
    finds the value whose rank interval covers each target.
    """
    c = cum.select(*[F.col(k).alias(f"_c_{k}") for k in by], F.col(value).alias("_c_value"),
                   (F.col(f"cum_{weight}") - F.col(weight)).alias("_lo"), F.col(f"cum_{weight}").alias("_hi"))
    cond = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in by]
    cond += [F.col("_lo") <= F.col(rank), F.col(rank) < F.col("_hi")]
    joined = targets.join(c, cond)
    return joined.select(*targets.columns, F.col("_c_value").alias(value))


def exact_quantiles(counts: DataFrame, by: Sequence[str], value: str, weight: str,
                    probs: Sequence[float], buckets: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group, from value counts.

    ``counts`` has one row per group and distinct value with its row count in
    ``weight``.  For probability p and n rows, h = (n - 1) p and the quantile is
    v[floor h] + (h - floor h) (v[ceil h] - v[floor h]).  p is taken in whole
    millionths, so a rank that is a whole number comes out as one.  Output: the group
    keys, ``q_index`` (position in ``probs``), ``prob`` and ``quantile``.
    """
    counts, keys = _group_cols(counts, by)
    cum = running_totals(counts, keys, value, [weight], buckets=buckets)
    sizes = counts.groupBy(*keys).agg(F.sum(weight).alias("_n"))
    prob_rows = F.explode(F.arrays_zip(
        F.sequence(F.lit(0), F.lit(len(probs) - 1)).alias("q_index"),
        F.array(*[F.lit(float(p)) for p in probs]).alias("prob"),
        F.array(*[F.lit(round(p * 1_000_000)).cast("long") for p in probs]).alias("millionths")))
    per = sizes.select(*keys, "_n", prob_rows.alias("_p")).select(
        *keys, "_n", F.col("_p.q_index").alias("q_index"), F.col("_p.prob").alias("prob"),
        ((F.col("_n") - 1) * F.col("_p.millionths") / F.lit(1_000_000)).alias("_h"))
    lo_hi = per.select(*keys, "q_index", "prob", "_h",
                       F.explode(F.array(F.floor("_h").cast("long"), F.ceil("_h").cast("long"))).alias("rank"))
    found = value_at_ranks(cum, keys, value, weight, lo_hi.distinct())
    agg = found.groupBy(*keys, "q_index", "prob", "_h").agg(
        F.min(value).alias("_vlo"), F.max(value).alias("_vhi"))
    q = F.col("_vlo") + (F.col("_h") - F.floor("_h")) * (F.col("_vhi") - F.col("_vlo"))
    out = agg.select(*keys, "q_index", "prob", q.alias("quantile"))
    return out.drop(_ALL) if not by else out


def quantile_array(quantiles: DataFrame, by: Sequence[str], name: str = "edges") -> DataFrame:
    """Collects the quantiles of each group into one array ordered by ``q_index``."""
    ordered = F.array_sort(F.collect_list(F.struct("q_index", "quantile")))
    return quantiles.groupBy(*by).agg(F.transform(ordered, lambda s: s["quantile"]).alias(name))


def count_below(edges: Column, value: Column) -> Column:
    """Number of array elements strictly below ``value``."""
    return F.size(F.filter(edges, lambda e: e < value))


def positions(df: DataFrame, by: Sequence[str], primary: str, secondary: str, descending: bool = True,
              secondary_descending: bool | None = None, out: str = "position",
              keep: Column | None = None) -> DataFrame:
    """Row number within each ``by`` group ordered by ``primary`` then ``secondary``.

    ``descending`` orders the primary key; ``secondary_descending`` (default:
    the same) orders the tie-break key.

    position = rows ranked before this row's primary value + rank of its
    secondary value among rows with the same primary value.  Both parts come
    from running totals, so neither a large group nor a heavily tied primary
    value is ordered by one task.  ``keep`` (a condition on ``_before``, the
    rows ranked before the primary value) drops primary values early, e.g.
    those past a top-k cut.  ``secondary`` must be unique within a group.
    """
    by = list(by)
    counts = df.groupBy(*by, primary).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(counts, by, primary, ["_c"], descending=descending)
    cum = cum.withColumn("_before", F.col("cum__c") - F.col("_c"))
    if keep is not None:
        cum = cum.where(keep)
    rows = join_groups(df, cum.select(*by, primary, "_before"), by + [primary]).withColumn("_one", F.lit(1))
    second_desc = descending if secondary_descending is None else secondary_descending
    inner = running_totals(rows, by + [primary], secondary, ["_one"], descending=second_desc, prefix="_in_")
    return inner.withColumn(out, (F.col("_before") + F.col("_in__one")).cast("long")).drop("_before", "_one", "_in__one")


def nearest_rows(df: DataFrame, by: Sequence[str], time: str, key: str, found: dict[str, tuple[Column, Column]],
                 after: bool = False, span: str = "minute", ranges: int | None = None) -> DataFrame:
    """Adds, for each name in ``found``, a value of the nearest earlier row of the group that meets a condition.

    ``found`` maps names to (condition, value); rows are ordered by ``time``, ties by ``key``.  With ``after`` the nearest
    later row is taken.  Rows are ordered within one ``span`` of time at a time, and what a span hands on is one row, so a
    group that holds most rows is still spread over many tasks.  With ``ranges``, ``time`` may be any ordered column, and
    that many ranges of its values take the place of the spans.
    """
    df, keys = _group_cols(df, by)
    rows = split_ranges(df, keys, time, ranges) if ranges else df.withColumn(_BUCKET, F.date_trunc(span, time))
    picked = {name: F.when(condition, F.struct(time, key, value.alias("v"))) for name, (condition, value) in found.items()}
    inside, across = (Window.partitionBy(*k).orderBy(*o) for k, o in ((keys + [_BUCKET], [time, key]), (keys, [_BUCKET])))
    if after:
        pick, edge, span_of = F.first, F.min, lambda w: w.rowsBetween(1, Window.unboundedFollowing)
    else:
        pick, edge, span_of = F.last, F.max, lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    edges = rows.groupBy(*keys, _BUCKET).agg(*(edge(p).alias(f"_far_{n}") for n, p in picked.items()))
    edges = edges.withColumns({f"_far_{n}": pick(f"_far_{n}", ignorenulls=True).over(span_of(across)) for n in picked})
    near = rows.withColumns({f"_near_{n}": pick(p, ignorenulls=True).over(span_of(inside)) for n, p in picked.items()})
    out = join_groups(near, edges, keys + [_BUCKET])
    out = out.withColumns({n: F.coalesce(f"_near_{n}", f"_far_{n}")["v"] for n in picked})
    return out.drop(_BUCKET, _ALL, *(f"_{side}_{n}" for side in ("near", "far") for n in picked))
