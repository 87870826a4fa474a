"""Targeting and profiling: top-scoring fractions, summaries, histograms, segment profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import gender_label, positive
from cardlens.functions.columns import finite_or_null
from cardlens.operators.ordering import positions


def top_fraction(rows: DataFrame, by: Sequence[str], score: str, key: str, rate: float = 0.10) -> DataFrame:
    """The floor(n * rate) highest-scoring rows of each group, ties by ascending key, with their rank.

    rank = 1 + rows with a higher score + rows with the same score and a
    smaller key.  Both counts come from distributed running totals: one over
    distinct scores, and one over keys inside the scores that reach the cut,
    so neither a large group nor a heavily tied score lands in one task.
    """
    by = list(by)
    rows = rows.where(F.col(score).isNotNull())
    sizes = rows.groupBy(*by).agg(F.floor(F.count(F.lit(1)).cast("double") * F.lit(float(rate))).cast("long")
                                  .alias("_m"))
    with_m = rows.join(sizes, by)
    ranked = positions(with_m, by + ["_m"], score, key, descending=True, secondary_descending=False, out="rank",
                       keep=F.col("_before") < F.col("_m"))
    return ranked.where(F.col("rank") <= F.col("_m")).drop("_m")


def score_summary(rows: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count(score).alias("scored"),
        F.avg(score).alias("mean_score"), F.min(score).alias("min_score"), F.max(score).alias("max_score"))


def active_loans(limit: str = "avg_loan_lmt", disbursed: str = "max_loan_dsbr_amt") -> Column:
    """Active loan products: one for a disbursed amount above 0, one for a loan limit above 0."""
    return (positive(disbursed).cast("long") + positive(limit).cast("long"))


def equal_width_histogram(values: DataFrame, by: Sequence[str], value: str, bins: Column | int) -> DataFrame:
    """Equal-width bins from the minimum to the maximum per group, the last bin closed.

    Equal minimum and maximum widen the range by 0.5 on both sides.  Every
    bin is reported, empty ones with count 0.  ``bins`` may be a column so
    that different groups use different bin counts.
    """
    by = list(by)
    nb = bins if isinstance(bins, Column) else F.lit(bins)
    v = values.select(*by, finite_or_null(value).alias("_v"), nb.alias("_bins")).where(F.col("_v").isNotNull())
    rng = v.groupBy(*by).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"), F.first("_bins").alias("_bins"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.withColumns({"_lo": F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")),
                           "_hi": F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0"))})
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))
    edge = lambda i: F.col("_lo") + i * F.col("_w")
    near = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w"))
    # The division may round to the other side of an edge, so the edges as reported decide.
    idx = near + F.when(F.col("_v") < edge(near), -1).when(F.col("_v") >= edge(near + 1), 1).otherwise(0)
    idx = F.least(idx, F.col("_bins") - 1).cast("long")
    counted = v.drop("_bins").join(rng.select(*by, "_lo", "_w", "_bins"), by).groupBy(*by, idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = rng.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    grid = grid.withColumn("bin", F.col("bin").cast("long"))
    out = grid.join(counted, by + ["bin"], "left")
    return out.select(*by, "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                      (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def male_share(label: Column, condition: Column | None = None) -> Column:
    """Rows labelled Male over all rows (null labels stay in the denominator)."""
    if condition is None:
        return F.try_divide(F.sum(F.coalesce((label == "Male").cast("long"), F.lit(0))), F.count(F.lit(1)))
    return F.try_divide(F.sum(F.when(condition & (label == "Male"), 1).otherwise(0)),
                        F.sum(F.when(condition, 1).otherwise(0)))


__all__ = ["active_loans", "equal_width_histogram", "gender_label", "male_share", "score_summary", "top_fraction"]
