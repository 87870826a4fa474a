"""Ranking metrics of binary scores: AUC, ROC and KS curves, lift, deciles, density.

All metrics start from per-score class counts (one row per group and
distinct score, combined map-side), so the work that follows scales with
the number of distinct scores, and the single descending ordering is
shared by AUC, KS and lift.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import bround6
from cardlens.operators.ordering import join_groups, count_below, exact_quantiles, quantile_array, running_totals

SCORE = "propensity_score"
LABEL = "target"


_ONE = "_one_group"


def _keyed(scored: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    """A constant group column when no grouping is asked for."""
    by = list(by)
    if by:
        return scored, by, False
    return scored.withColumn(_ONE, F.lit(0)), [_ONE], True


def _unkeyed(df: DataFrame, added: bool) -> DataFrame:
    return df.drop(_ONE) if added else df


def score_counts(scored: DataFrame, by: Sequence[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Rows, positives and negatives per group and distinct score (null scores and labels left out).

    The result has one row per distinct score and is reused by several
    metrics, so it is persisted.
    """
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return (rows.groupBy(*by, score)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("pos"))
            .withColumn("neg", F.col("rows") - F.col("pos"))).persist()


def descending_cumulative(counts: DataFrame, by: Sequence[str], score: str = SCORE) -> DataFrame:
    """Adds inclusive running totals cum_rows, cum_pos and cum_neg by descending score,
    plus the group totals tot_rows, tot_pos and tot_neg."""
    cum = running_totals(counts, by, score, ["rows", "pos", "neg"], descending=True)
    totals = counts.groupBy(*by).agg(F.sum("rows").alias("tot_rows"), F.sum("pos").alias("tot_pos"),
                                     F.sum("neg").alias("tot_neg"))
    return join_groups(cum, totals, list(by)).persist()


def _both_classes() -> F.Column:
    return (F.col("tot_pos") > 0) & (F.col("tot_neg") > 0)


def auc_from_cumulative(cum: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact AUC with ties counting half: sum(neg * (cum_pos - pos / 2)) / (P * N)."""
    agg = cum.groupBy(*by).agg(
        F.first("tot_rows").alias("rows"), F.first("tot_pos").alias("positives"), F.first("tot_neg").alias("_neg_all"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_num"))
    auc = F.when((F.col("positives") > 0) & (F.col("_neg_all") > 0),
                 F.col("_num") / (F.col("positives").cast("double") * F.col("_neg_all")))
    return agg.select(*by, "rows", "positives", auc.alias("auc"))


def roc_auc(scored: DataFrame, by: Sequence[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    scored, by, _added = _keyed(scored, by)
    counts = score_counts(scored, by, score, label)
    return _unkeyed(auc_from_cumulative(descending_cumulative(counts, by, score), by), _added)


def _shares(cum: DataFrame) -> DataFrame:
    return cum.withColumns({
        "cum_pos_share": F.col("cum_pos") / F.col("tot_pos"),
        "cum_neg_share": F.col("cum_neg") / F.col("tot_neg"),
    })


def ks_from_cumulative(cum: DataFrame, by: Sequence[str], score: str = SCORE) -> DataFrame:
    """KS = max |cum_pos_share - cum_neg_share| over distinct scores; ks_score = largest score attaining it."""
    gaps = _shares(cum.where(_both_classes())).withColumn(
        "_gap", F.abs(F.col("cum_pos_share") - F.col("cum_neg_share")))
    best = gaps.groupBy(*by).agg(F.max(F.struct("_gap", score)).alias("_best"))
    found = best.select(*by, F.col("_best._gap").alias("ks"), F.col(f"_best.{score}").alias("ks_score"))
    groups = cum.select(*by).distinct()
    return join_groups(groups, found, list(by), "left")


def ks_statistic(scored: DataFrame, by: Sequence[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    scored, by, _added = _keyed(scored, by)
    counts = score_counts(scored, by, score, label)
    return _unkeyed(ks_from_cumulative(descending_cumulative(counts, by, score), by, score), _added)


def ks_curve(scored: DataFrame, by: Sequence[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    scored, by, _added = _keyed(scored, by)
    cum = descending_cumulative(score_counts(scored, by, score, label), by, score)
    out = _shares(cum.where(_both_classes()))
    return _unkeyed(out.select(*by, F.col(score).alias("score"), F.col("cum_rows").alias("position"),
                      "cum_pos_share", "cum_neg_share",
                      (F.col("cum_pos_share") - F.col("cum_neg_share")).alias("gap")), _added)


def roc_curve(scored: DataFrame, by: Sequence[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """One point per distinct score threshold plus the (0, 0) start with a null threshold."""
    scored, by, _added = _keyed(scored, by)
    cum = descending_cumulative(score_counts(scored, by, score, label), by, score).where(_both_classes())
    points = cum.select(*by, F.col(score).alias("threshold"),
                        (F.col("cum_neg") / F.col("tot_neg")).alias("fpr"),
                        (F.col("cum_pos") / F.col("tot_pos")).alias("tpr"))
    starts = cum.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return _unkeyed(points.unionByName(starts), _added)


def lift_from_cumulative(scored: DataFrame, cum: DataFrame, by: Sequence[str], k: float = 0.10,
                         score: str = SCORE, label: str = LABEL, key: str = "customer_id") -> DataFrame:
    """Target rate of the top floor(n * k) rows over the overall rate.

    Rows are ranked by descending score, ties by ascending ``key``.  The
    scores strictly above the boundary score are taken whole from the running
    totals; at the boundary score itself a second running total over ``key``
    takes exactly the rows still needed.
    """
    by = list(by)
    m = F.floor(F.col("tot_rows").cast("double") * F.lit(float(k))).cast("long")
    with_m = cum.withColumn("_m", m)
    boundary = with_m.where((F.col("cum_rows") - F.col("rows") < F.col("_m")) & (F.col("_m") <= F.col("cum_rows")))
    boundary = boundary.select(*by, F.col(score).alias("_t"),
                               (F.col("cum_pos") - F.col("pos")).alias("_pos_above"),
                               (F.col("_m") - (F.col("cum_rows") - F.col("rows"))).alias("_need"))
    b = boundary.select(*[F.col(c).alias(f"_b_{c}") for c in by], "_t", "_need")
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        *by, key, score, F.col(label).cast("long").alias("_y"))
    cond = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in by] + [F.col(score) == F.col("_t")]
    tie_rows = rows.join(b, cond).select(*by, key, "_y", "_need", F.lit(1).alias("_one"))
    tie_cum = running_totals(tie_rows, by, key, ["_one"])
    tie_pos = tie_cum.where(F.col("cum__one") <= F.col("_need")).groupBy(*by).agg(F.sum("_y").alias("_tie_pos"))
    totals = with_m.select(*by, "tot_rows", "tot_pos", "_m").distinct()
    out = join_groups(join_groups(totals, boundary.select(*by, "_pos_above"), by, "left"), tie_pos, by, "left")
    top_pos = F.when(F.col("_m") > 0, F.coalesce(F.col("_pos_above"), F.lit(0)) + F.coalesce(F.col("_tie_pos"), F.lit(0))) \
        .otherwise(F.lit(0)).cast("long")
    out = out.withColumn("top_positives", top_pos)
    lift = F.when((F.col("_m") > 0) & (F.col("tot_pos") > 0),
                  (F.col("top_positives") / F.col("_m")) / (F.col("tot_pos") / F.col("tot_rows")))
    return out.select(*by, F.col("tot_rows").alias("rows"), F.col("_m").alias("top_rows"), "top_positives", lift.alias("lift"))


def lift_at_k(scored: DataFrame, by: Sequence[str], k: float = 0.10, score: str = SCORE,
              label: str = LABEL, key: str = "customer_id") -> DataFrame:
    scored, by, _added = _keyed(scored, by)
    cum = descending_cumulative(score_counts(scored, by, score, label), by, score)
    return _unkeyed(lift_from_cumulative(scored, cum, by, k, score, label, key), _added)


def ranking_metrics(scored: DataFrame, by: Sequence[str], k: float = 0.10, score: str = SCORE,
                    label: str = LABEL, key: str = "customer_id") -> DataFrame:
    """Rows, positives, AUC, KS and lift at k per group.

    The three metrics share one set of score counts and one descending ordering.
    """
    by = list(by)
    cum = descending_cumulative(score_counts(scored, by, score, label), by, score)
    auc = auc_from_cumulative(cum, by)
    ks = ks_from_cumulative(cum, by, score)
    lift = lift_from_cumulative(scored, cum, by, k, score, label, key)
    return join_groups(join_groups(auc, ks, by, "left"), lift.select(*by, "lift"), by, "left")


def evaluate(scored: DataFrame, by: Sequence[str], k: float = 0.10, score: str = SCORE,
             label: str = LABEL, key: str = "customer_id") -> DataFrame:
    """``ranking_metrics`` with AUC, KS and lift rounded half to even to 6 places."""
    scored, by, _added = _keyed(scored, by)
    out = ranking_metrics(scored, by, k, score, label, key)
    return _unkeyed(out.select(*by, "rows", "positives", bround6("auc").alias("auc"), bround6("ks").alias("ks"),
                      bround6("lift").alias(f"lift_at_{int(round(k * 100))}")), _added)


DECILE_PROBS = [j / 10 for j in range(11)]


def quantile_edges(scored: DataFrame, by: Sequence[str], score: str = SCORE,
                   probs: Sequence[float] = DECILE_PROBS) -> DataFrame:
    """Interpolated quantile edges of the score per group, as an array ordered by probability."""
    counts = scored.where(F.col(score).isNotNull()).groupBy(*by, score).agg(F.count(F.lit(1)).alias("rows"))
    return quantile_array(exact_quantiles(counts, by, score, "rows", probs), by)


def assign_buckets(rows: DataFrame, edges: DataFrame, by: Sequence[str], value: str,
                   out: str = "bucket") -> DataFrame:
    """Bucket = number of distinct interior edges strictly below the value.

    Duplicate edges are dropped first; with one distinct edge the bucket is null.
    """
    e = edges.withColumn("_d", F.array_distinct(F.col("edges")))
    interior = F.slice(F.col("_d"), 2, F.greatest(F.size("_d") - 2, F.lit(0)))
    bucket = F.when((F.size("_d") > 1) & F.col(value).isNotNull(), count_below(interior, F.col(value)).cast("long"))
    return rows.join(e.select(*by, "_d"), list(by), "left").withColumn(out, bucket).drop("_d")


def quantile_buckets(scored: DataFrame, by: Sequence[str], score: str = SCORE) -> DataFrame:
    scored, by, _added = _keyed(scored, by)
    return _unkeyed(assign_buckets(scored, quantile_edges(scored, by, score), by, score), _added)


def decile_table(bucketed: DataFrame, by: Sequence[str], label: str = LABEL) -> DataFrame:
    """Per bucket, highest first: counts, response rate, lift and cumulative shares."""
    by = list(by)
    per = (bucketed.where(F.col("bucket").isNotNull())
           .groupBy(*by, F.col("bucket").alias("decile"))
           .agg(F.count(F.lit(1)).alias("total"), F.sum(F.col(label).cast("long")).alias("positives"))
           .withColumn("negatives", F.col("total") - F.col("positives")))
    group = Window.partitionBy(*by)
    down = Window.partitionBy(*by).orderBy(F.col("decile").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumns({
        "_gt": F.sum("total").over(group), "_gp": F.sum("positives").over(group),
        "_gn": F.sum("negatives").over(group),
        "cum_total": F.sum("total").over(down), "cum_positives": F.sum("positives").over(down),
        "cum_negatives": F.sum("negatives").over(down),
    })
    rate = F.col("positives") / F.col("total")
    group_rate = F.try_divide(F.col("_gp"), F.col("_gt"))
    return per.select(
        *by, "decile", "total", "positives", "negatives", rate.alias("response_rate"),
        F.when(group_rate > 0, rate / group_rate).alias("lift"),
        "cum_total", "cum_positives", "cum_negatives",
        F.when(F.col("_gt") > 0, F.col("cum_total") / F.col("_gt")).alias("cum_total_pct"),
        F.when(F.col("_gp") > 0, F.col("cum_positives") / F.col("_gp")).alias("cum_positives_pct"),
        F.when(F.col("_gn") > 0, F.col("cum_negatives") / F.col("_gn")).alias("cum_negatives_pct"),
    )


def lift_gain_curve(deciles: DataFrame, by: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.col("decile").desc())
    return deciles.select(*by, F.row_number().over(w).cast("long").alias("position"), "lift",
                          F.col("cum_total_pct").alias("population_share"),
                          F.col("cum_positives_pct").alias("gain"))


def score_density(scored: DataFrame, by: Sequence[str], points: int = 200, score: str = SCORE,
                  label: str = LABEL) -> DataFrame:
    """Gaussian kernel density of the score per group and class on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) (sample deviation s); the grid runs from
    min - 3h to max + 3h.  Scores are first counted per distinct value, so the
    kernel sum costs distinct values times grid points.
    """
    scored, by, _added = _keyed(scored, by)
    by = list(by)
    keys = by + [label]
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(score).alias("_s"),
                                    F.min(score).alias("_min"), F.max(score).alias("_max"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumns({"_lo": F.col("_min") - 3 * F.col("_h"), "_hi": F.col("_max") + 3 * F.col("_h")})
    counts = rows.groupBy(*keys, score).agg(F.count(F.lit(1)).alias("_c"))
    grid = counts.join(stats, keys).select(
        *keys, score, "_c", "_n", "_h", "_lo", "_hi",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
    point = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("point_index") / F.lit(float(points - 1))
    grid = grid.withColumn("point", point)
    kernel = F.col("_c") * F.exp(-F.pow(F.col("point") - F.col(score), 2) / (2 * F.col("_h") * F.col("_h")))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    dens = grid.groupBy(*keys, "point_index", "point", "_n", "_h").agg(F.sum(kernel).alias("_k"))
    return _unkeyed(dens.select(*by, F.col(label).cast("long").alias(label), F.col("point_index").cast("long"),
                       "point", (F.col("_k") / norm).alias("density")), _added)


def approx_quantile_edges(scored: DataFrame, by: Sequence[str], score: str = SCORE, q: int = 10,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate j/q quantiles (j = 1..q-1) per group, rank error about n / accuracy."""
    scored, by, _added = _keyed(scored, by)
    probs = [j / q for j in range(1, q)]
    edges = (scored.where(F.col(score).isNotNull()).groupBy(*by)
             .agg(F.percentile_approx(score, probs, accuracy).alias("_e")))
    return _unkeyed(edges.select(*by, F.posexplode("_e").alias("_pos", "edge")).select(
        *by, (F.col("_pos") + 1).cast("long").alias("j"), "edge"), _added)
