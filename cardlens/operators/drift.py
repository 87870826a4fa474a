"""Drift tests between a baseline table and current rows, per feature and optional group.

Every test reads one shared table: the distinct finite values of each group
(for example a time window) and feature, with their places in the sorted
baseline.  The baseline is read and sorted once and never copied to the
groups, so more groups cost no more than their own values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cardlens.functions import chi2_sf, finite, ks_pvalue, normal_sf2
from cardlens.functions.columns import missing
from cardlens.operators.ordering import nearest_rows, ranges_needed, running_totals
from cardlens.schema import DRIFT_EXCLUDED
from cardlens.session import materialize

FEATURE = "feature"
P_VALUE_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1


def comparable_columns(baseline: DataFrame, current: DataFrame,
                       excluded: Sequence[str] = DRIFT_EXCLUDED) -> list[dict]:
    """Columns on either side with their types and whether drift analysis compares them.

    Comparable: present on both sides by exact name, numeric in the baseline,
    not excluded and not a timestamp.
    """
    b = {f.name: f.dataType for f in baseline.schema.fields}
    c = {f.name: f.dataType for f in current.schema.fields}
    out = []
    for name in list(b) + [n for n in c if n not in b]:
        bt, ct = b.get(name), c.get(name)
        is_time = any(t is not None and t.typeName().startswith("timestamp") for t in (bt, ct))
        comparable = (bt is not None and ct is not None and isinstance(bt, NumericType)
                      and name not in excluded and not is_time)
        out.append({"column": name, "baseline_type": bt.simpleString() if bt else None,
                    "current_type": ct.simpleString() if ct else None, "comparable": comparable,
                    "type_changed": bt is not None and ct is not None and bt != ct})
    return out


def comparable_names(baseline: DataFrame, current: DataFrame) -> list[str]:
    names = [c["column"] for c in comparable_columns(baseline, current) if c["comparable"]]
    if not names:
        raise ValueError("no column is comparable between the baseline and the current rows")
    return names


def unpivot_finite(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., feature, value) for every finite value of the features."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias(FEATURE), F.col(f).cast("double").alias("value"))
                                for f in features])).alias("_p")
    long = df.select(*by, pairs).select(*by, f"_p.{FEATURE}", "_p.value")
    return long.where(finite("value"))


def ranked_counts(baseline: DataFrame, current: DataFrame, features: Sequence[str],
                  by: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Counts of each finite value with its place in the sorted baseline, and the ranges used to order them.

    Baseline rows hold ``nb`` (and null groups), rows of the current side hold ``nc``.  ``cum_nb`` and ``cum_sb`` count
    and sum the baseline values up to this one, ``peer_nb`` counts those equal to it.  The baseline is sorted once, with
    the values of all groups among its own, however many groups there are.
    """
    by = list(by)
    rows = F.count(F.lit(1))
    none = F.lit(0).cast("long")
    base = unpivot_finite(baseline, features).groupBy(FEATURE, "value").agg(rows.alias("nb")).withColumn("nc", none)
    cur = unpivot_finite(current, features, by).groupBy(*by, FEATURE, "value").agg(rows.alias("nc")).withColumn("nb", none)
    counts = materialize(cur.unionByName(base, allowMissingColumns=True).withColumn("sb", F.col("nb") * F.col("value")))
    ranges = ranges_needed(counts, [FEATURE])
    return materialize(running_totals(counts, [FEATURE], "value", ["nb", "sb"], buckets=ranges, peers=True)), ranges


def feature_stats(ranked: DataFrame, baseline: DataFrame, current: DataFrame, features: Sequence[str],
                  by: Sequence[str] = ()) -> DataFrame:
    """Per group and feature: finite counts n_baseline and n_current, distinct values k of both sides, the largest
    value, baseline mean and population deviation, and the row counts of both sides."""
    by = list(by)
    names = F.explode(F.array(*[F.lit(f) for f in features])).alias(FEATURE)
    groups = current.groupBy(*by).agg(F.count(F.lit(1)).alias("current_rows")).select(*by, "current_rows", names)
    spread = [F.struct(F.lit(f).alias(FEATURE), F.stddev_pop(F.when(finite(f), F.col(f).cast("double"))).alias("sigma"))
              for f in features]
    whole = baseline.agg(F.count(F.lit(1)).alias("baseline_rows"), F.array(*spread).alias("_s")).select(
        "baseline_rows", F.inline("_s"))
    base = ranked.where("nb > 0").groupBy(FEATURE).agg(
        F.sum("nb").alias("n_baseline"), F.count(F.lit(1)).alias("_kb"), F.max("value").alias("_vb"),
        (F.sum("sb") / F.sum("nb")).alias("mean"))
    cur = ranked.where("nc > 0").groupBy(*by, FEATURE).agg(
        F.sum("nc").alias("n_current"), F.count_if(F.col("peer_nb") == 0).alias("_kc"), F.max("value").alias("_vc"))
    # Every feature of every group appears, also with no finite values.
    out = groups.join(whole, FEATURE).join(base, FEATURE, "left").join(cur, by + [FEATURE], "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return out.select(*by, FEATURE, zero("n_baseline").alias("n_baseline"), zero("n_current").alias("n_current"),
                      (zero("_kb") + zero("_kc")).alias("k"), F.greatest("_vb", "_vc").alias("vmax"), "mean", "sigma",
                      "baseline_rows", "current_rows")


def ks_and_wasserstein(ranked: DataFrame, ranges: int, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Two-sample KS statistic and p-value, and the normalised Wasserstein-1 distance.

    Both follow from the places of a group's own values in the baseline.  Between two neighbouring values of the group
    its distribution F is level, and the baseline's B only rises, so |B - F| is largest at the ends.  The area between
    them comes from the integral of B, which is (value * count - sum) / rows; where B crosses F inside the gap, the area
    is split at the baseline value of F's rank.
    """
    by = list(by)
    keys = by + [FEATURE]
    own = running_totals(ranked.where("nc > 0"), keys, "value", ["nc"], buckets=ranges, with_next=True)
    own = own.join(stats.where("n_baseline > 0").select(*keys, "n_baseline", "n_current", "mean"), keys)
    n_b, n_c = F.col("n_baseline"), F.col("n_current")

    def area(value, count, total, level):
        """Integral of B - level up to ``value``, without the part that all such integrals share."""
        return (value * count - total) / n_b - level * value

    def side(count, passed):
        """1 where B has reached the group's level, else -1."""
        return F.when(count >= F.ceil(passed * n_b / n_c), 1).otherwise(-1)

    before, below = F.col("cum_nc") - F.col("nc"), F.col("cum_nb") - F.col("peer_nb")
    place = F.col("value"), F.col("cum_nb"), F.col("cum_sb")
    after = side(F.col("cum_nb"), F.col("cum_nc"))
    end = F.when(F.col("next_value").isNull(), after * F.col("mean")).otherwise(0.0)
    own = own.select(
        *keys, n_b, F.lit(1).alias("_own"), (F.ceil(F.col("cum_nc") * n_b / n_c) - 1).alias("_rank"),
        (F.col("cum_nc") / n_c).alias("_level"), F.when(after < 0, F.col("next_value")).alias("_until"),
        F.greatest(F.abs(F.col("cum_nb") / n_b - F.col("cum_nc") / n_c), F.abs(below / n_b - before / n_c)).alias("_gap"),
        (side(below, before) * area(*place, before / n_c) - after * area(*place, F.col("cum_nc") / n_c) - end).alias("_area"))
    base = ranked.where("nb > 0").select(
        FEATURE, F.lit(0).alias("_own"), (F.col("cum_nb") - F.col("nb")).alias("_rank"), F.struct(*place).alias("_place"))
    both = nearest_rows(own.unionByName(base, allowMissingColumns=True), [FEATURE], "_rank", "_own",
                        {"_cross": (F.col("_own") == 0, F.col("_place"))}, ranges=ranges).where("_own = 1")
    x = F.col("_cross")
    split = F.when(x["value"] < F.col("_until"), 2 * area(x["value"], x["cum_nb"], x["cum_sb"], F.col("_level"))).otherwise(0.0)
    per = both.groupBy(*keys).agg(F.max("_gap").alias("statistic"), F.sum(F.col("_area") - split).alias("_w"))
    out = stats.join(per, keys, "left")
    nb, nc = F.col("n_baseline").cast("double"), F.col("n_current").cast("double")
    lam = F.col("statistic") * F.sqrt(F.try_divide(nb * nc, nb + nc))
    score = F.greatest("_w", F.lit(0.0)) / F.greatest(F.coalesce(F.col("sigma"), F.lit(0.0)), F.lit(0.001))
    return out.select(*keys, "statistic", F.when(F.col("statistic").isNotNull(), ks_pvalue(lam)).alias("p_value"),
                      F.when(F.col("_w").isNotNull(), score).alias("wasserstein"),
                      "n_baseline", "n_current", "k", "baseline_rows", "current_rows")


def category_counts(ranked: DataFrame, stats: DataFrame, by: Sequence[str] = (), max_categories: int = 5) -> DataFrame:
    """(by..., feature, value, nb, nc) of the features with at most ``max_categories`` values, so that only these few
    baseline counts are repeated for every group."""
    few = stats.where(F.col("k") <= max_categories).select(*by, FEATURE)
    base = ranked.where("nb > 0").select(FEATURE, "value", "nb", "nc").join(few, FEATURE)
    both = base.unionByName(ranked.where("nc > 0").select(*by, FEATURE, "value", "nb", "nc").join(few, [*by, FEATURE]))
    return both.groupBy(*by, FEATURE, "value").agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc"))


def category_tests(counts: DataFrame, stats: DataFrame, by: Sequence[str] = (), max_categories: int = 5) -> DataFrame:
    """Chi-square, two-proportion z and Jensen-Shannon, for features with few distinct values."""
    by = list(by)
    keys = by + [FEATURE]
    c = counts.join(stats.select(*keys, "n_baseline", "n_current", "k", "vmax"), keys)
    c = c.where(F.col("k") <= max_categories)
    nb_t, nc_t = F.col("n_baseline").cast("double"), F.col("n_current").cast("double")
    expected = F.try_divide(F.col("nb"), nb_t) * nc_t
    chi_term = F.when(F.col("nb") > 0, F.try_divide(F.pow(F.col("nc") - expected, 2), expected)).otherwise(F.lit(0.0))
    p_b, q_c = F.try_divide(F.col("nb"), nb_t), F.try_divide(F.col("nc"), nc_t)
    m = (p_b + q_c) / 2
    js_term = (F.when(p_b > 0, 0.5 * p_b * F.log(p_b / m)).otherwise(0.0)
               + F.when(q_c > 0, 0.5 * q_c * F.log(q_c / m)).otherwise(0.0))
    success = F.col("value") == F.col("vmax")
    agg = c.groupBy(*keys).agg(
        F.sum(chi_term).alias("chi_statistic"),
        F.max(F.when((F.col("nb") == 0) & (F.col("nc") > 0), 1).otherwise(0)).alias("_unseen"),
        F.sum(js_term).alias("_div"),
        F.sum(F.when(success, F.col("nb")).otherwise(0)).alias("_sb"),
        F.sum(F.when(success, F.col("nc")).otherwise(0)).alias("_sc"),
        F.first("n_baseline").alias("n_baseline"), F.first("n_current").alias("n_current"),
        F.first("k").alias("k"))
    nb_t, nc_t = F.col("n_baseline").cast("double"), F.col("n_current").cast("double")
    dof = (F.col("k") - 1).cast("long")
    chi_p = (F.when(F.col("_unseen") == 1, F.lit(0.0)).when(dof == 0, F.lit(1.0))
             .otherwise(chi2_sf(F.col("chi_statistic"), dof)))
    pb, pc = F.try_divide(F.col("_sb"), nb_t), F.try_divide(F.col("_sc"), nc_t)
    pooled = F.try_divide(F.col("_sb") + F.col("_sc"), nb_t + nc_t)
    den = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), nb_t) + F.try_divide(F.lit(1.0), nc_t)))
    z = F.when(den > 0, F.try_divide(pb - pc, den)).otherwise(F.lit(0.0))
    z_p = F.when(den > 0, normal_sf2(z)).otherwise(F.lit(1.0))
    both = (F.col("n_baseline") > 0) & (F.col("n_current") > 0)
    return agg.select(
        *keys, "k",
        F.when(both, F.col("chi_statistic")).alias("chi_statistic"), dof.alias("dof"),
        F.when(both, chi_p).alias("chi_p_value"),
        F.when(both & (F.col("k") <= 2), z).alias("z"), F.when(both & (F.col("k") <= 2), z_p).alias("z_p_value"),
        F.when(both, F.sqrt(F.greatest(F.col("_div"), F.lit(0.0)))).alias("js_distance"))


def all_tests(baseline: DataFrame, current: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Every test's result per group and feature (category tests null where they do not apply)."""
    by = list(by)
    ranked, ranges = ranked_counts(baseline, current, features, by)
    stats = materialize(feature_stats(ranked, baseline, current, features, by))
    kw = ks_and_wasserstein(ranked, ranges, stats, by)
    cat = category_tests(category_counts(ranked, stats, by), stats, by)
    return kw.join(cat.drop("k"), by + [FEATURE], "left")


def choose_test(tests: DataFrame, small_baseline: int = 1000) -> DataFrame:
    """Picks a test per feature by baseline size and distinct values; adds test, score, threshold, drift."""
    r, k = F.col("baseline_rows"), F.col("k")
    test = (F.when(r <= small_baseline, F.when(k <= 2, "z").when(k <= 5, "chi_square").otherwise("ks"))
            .otherwise(F.when(k <= 5, "jensen_shannon").otherwise("wasserstein")))
    score = (F.when(F.col("test") == "z", F.col("z_p_value"))
             .when(F.col("test") == "chi_square", F.col("chi_p_value"))
             .when(F.col("test") == "ks", F.col("p_value"))
             .when(F.col("test") == "jensen_shannon", F.col("js_distance"))
             .otherwise(F.col("wasserstein")))
    is_p = F.col("test").isin("z", "chi_square", "ks")
    threshold = F.when(is_p, F.lit(P_VALUE_THRESHOLD)).otherwise(F.lit(DISTANCE_THRESHOLD))
    drift = F.when(is_p, F.col("score") < F.col("threshold")).otherwise(F.col("score") >= F.col("threshold"))
    return (tests.withColumn("test", test).withColumn("score", score)
            .withColumn("threshold", threshold).withColumn("drift", drift))


def dataset_summary(feature_rows: DataFrame, by: Sequence[str] = (), share_threshold: float = 0.1) -> DataFrame:
    """Share and count of drifted features, their sorted names, every score, and both sample sizes."""
    drifted = F.coalesce(F.col("drift"), F.lit(False))
    agg = feature_rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_features"),
        F.sum(drifted.cast("long")).alias("drifted_count"),
        F.array_sort(F.collect_list(F.when(drifted, F.col(FEATURE)))).alias("drifted_features"),
        F.map_from_entries(F.collect_list(F.struct(F.col(FEATURE), F.col("score")))).alias("drift_scores"),
        F.first("baseline_rows").alias("baseline_rows"), F.first("current_rows").alias("current_rows"))
    share = F.col("drifted_count") / F.col("total_features")
    return agg.select(*by, (share > share_threshold).alias("drift_detected"), share.alias("drift_share"),
                      F.col("drifted_count").cast("long"), F.col("total_features").cast("long"),
                      "drifted_features", "drift_scores", F.col("baseline_rows").cast("long"),
                      F.col("current_rows").cast("long"))


def missing_ratio(baseline: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    def shares(df: DataFrame, name: str) -> DataFrame:
        row = df.agg(*[F.avg(missing(f).cast("double")).alias(f) for f in features])
        stacked = F.explode(F.array(*[F.struct(F.lit(f).alias(FEATURE), F.col(f).alias(name)) for f in features]))
        return row.select(stacked.alias("_s")).select("_s.*")
    return shares(baseline, "baseline_missing").join(shares(current, "current_missing"), FEATURE)


def shared_histograms(baseline: DataFrame, current: DataFrame, features: Sequence[str], bins: int = 10) -> DataFrame:
    """Histograms of both sides on shared equal-width bins from the joint minimum to maximum."""
    b = unpivot_finite(baseline, features).withColumn("_side", F.lit("b"))
    c = unpivot_finite(current, features).withColumn("_side", F.lit("c"))
    both = b.unionByName(c)
    rng = both.groupBy(FEATURE).agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"),
                                    F.sum(F.when(F.col("_side") == "b", 1).otherwise(0)).alias("_nb"),
                                    F.sum(F.when(F.col("_side") == "c", 1).otherwise(0)).alias("_nc"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.withColumns({"_lo": F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")),
                           "_hi": F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0"))})
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    idx = F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("long")
    counted = both.join(rng.select(FEATURE, "_lo", "_w"), FEATURE).groupBy(FEATURE, idx.alias("bin")).agg(
        F.sum(F.when(F.col("_side") == "b", 1).otherwise(0)).cast("long").alias("baseline_count"),
        F.sum(F.when(F.col("_side") == "c", 1).otherwise(0)).cast("long").alias("current_count"))
    names = baseline.sparkSession.createDataFrame([(f,) for f in features], f"{FEATURE} string")
    grid = names.join(rng, FEATURE).select(
        FEATURE, "_lo", "_w", "_nb", "_nc", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.withColumn("bin", F.col("bin").cast("long"))
    out = grid.join(counted, [FEATURE, "bin"], "left")
    bc, cc = F.coalesce("baseline_count", F.lit(0)), F.coalesce("current_count", F.lit(0))
    return out.select(FEATURE, "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                      (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                      bc.cast("long").alias("baseline_count"), cc.cast("long").alias("current_count"),
                      F.when(F.col("_nb") > 0, bc / F.col("_nb")).alias("baseline_share"),
                      F.when(F.col("_nc") > 0, cc / F.col("_nc")).alias("current_share"))


def profile(df: DataFrame, features: Sequence[str], dataset: str) -> DataFrame:
    """Count, missing, distinct, infinite, moments, quartiles, mode and 1.5 IQR outliers per feature.

    Quartiles are exact interpolated order statistics from value counts.
    """
    from cardlens.operators.ordering import exact_quantiles
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias(FEATURE), F.col(f).cast("double").alias("value"))
                                for f in features])).alias("_p")
    long = df.select(pairs).select(f"_p.{FEATURE}", "_p.value").persist()
    inf = F.abs(F.col("value")) == F.lit(float("inf"))
    basic = long.groupBy(FEATURE).agg(
        F.count(F.lit(1)).alias("count"), F.sum(missing("value").cast("long")).alias("missing"),
        F.sum(F.coalesce(inf, F.lit(False)).cast("long")).alias("infinite"))
    fin = long.where(finite("value"))
    moments = fin.groupBy(FEATURE).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                                       F.min("value").alias("min"), F.max("value").alias("max"))
    counts = fin.groupBy(FEATURE, "value").agg(F.count(F.lit(1)).alias("c")).persist()
    distinct = long.where(~missing("value")).select(FEATURE, "value").distinct().groupBy(FEATURE).agg(
        F.count(F.lit(1)).alias("distinct"))
    mode = counts.groupBy(FEATURE).agg(F.max(F.struct(F.col("c"), -F.col("value"))).alias("_m")).select(
        FEATURE, (-F.col("_m.col2")).alias("mode"))
    q = exact_quantiles(counts, [FEATURE], "value", "c", [0.25, 0.5, 0.75])
    qw = q.groupBy(FEATURE).agg(*[F.max(F.when(F.col("q_index") == i, F.col("quantile"))).alias(n)
                                  for i, n in enumerate(["q25", "median", "q75"])])
    iqr = F.col("q75") - F.col("q25")
    out_cnt = counts.join(qw, FEATURE).groupBy(FEATURE).agg(F.sum(F.when(
        (F.col("value") < F.col("q25") - 1.5 * iqr) | (F.col("value") > F.col("q75") + 1.5 * iqr), F.col("c"))
        .otherwise(0)).alias("outliers"))
    names = df.sparkSession.createDataFrame([(f,) for f in features], f"{FEATURE} string")
    out = (names.join(basic, FEATURE, "left").join(distinct, FEATURE, "left").join(moments, FEATURE, "left")
           .join(qw, FEATURE, "left").join(mode, FEATURE, "left").join(out_cnt, FEATURE, "left"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return out.select(F.lit(dataset).alias("dataset"), FEATURE, zero("count").alias("count"),
                      zero("missing").alias("missing"), zero("distinct").alias("distinct"),
                      zero("infinite").alias("infinite"), "mean", "std", "min", "q25", "median", "q75", "max",
                      "mode", F.when(F.col("q25").isNotNull(), zero("outliers")).alias("outliers"))
