"""Pairwise Pearson correlation of many columns in one pass.

Each partition computes, with numpy matrix products, the pairwise-complete
sufficient statistics of every column pair (count, sums, sums of squares and
cross products) on values shifted by the column means; Spark then sums those
statistics over partitions per pair.  The cost is one scan plus one small
aggregation whatever the number of pairs, and no pair of rows is ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.session import ship_package

STATS = ["n", "sa", "sb", "saa", "sbb", "sab"]


def _partition_stats(columns: Sequence[str], shift: Sequence[float]):
    k = len(columns)
    mu = np.asarray(shift, dtype="float64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {s: np.zeros((k, k)) for s in STATS}
        for pdf in batches:
            x = pdf[list(columns)].to_numpy(dtype="float64", na_value=np.nan) - mu
            m = (~np.isnan(x)).astype("float64")
            xz = np.where(m > 0, x, 0.0)
            acc["n"] += m.T @ m
            acc["sa"] += xz.T @ m
            acc["sb"] += m.T @ xz
            acc["saa"] += (xz * xz).T @ m
            acc["sbb"] += m.T @ (xz * xz)
            acc["sab"] += xz.T @ xz
        a, b = np.divmod(np.arange(k * k), k)
        yield pd.DataFrame({"a": a, "b": b, **{s: acc[s].ravel() for s in STATS}})

    return run


def pairwise_pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature_a, feature_b, rows, correlation) for every ordered pair of ``columns``.

    rows counts the rows where both are non-null and not NaN; correlation is
    null with fewer than two such rows or when either side is constant.
    """
    ship_package(df.sparkSession)
    columns = list(columns)
    clean = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in columns]
    values = df.select(*clean)
    means = values.agg(*[F.avg(c).alias(c) for c in columns]).first()
    shift = [means[c] if means[c] is not None else 0.0 for c in columns]
    schema = "a int, b int, " + ", ".join(f"{s} double" for s in STATS)
    per_part = values.mapInPandas(_partition_stats(columns, shift), schema)
    tot = per_part.groupBy("a", "b").agg(*[F.sum(s).alias(s) for s in STATS])
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    centre = F.array(*[F.lit(abs(float(s))) for s in shift])

    def varies(variation, squares, column):
        """Whether the variation is more than the rounding of equal values."""
        noise = n * F.pow(F.element_at(centre, F.col(column).cast("int") + 1) * 1e-13, 2)
        return variation > F.greatest(squares * 1e-12, noise)

    r = F.when((n >= 2) & varies(va, F.col("saa"), "a") & varies(vb, F.col("sbb"), "b"),
               F.least(F.greatest(cov / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0)))
    names = F.array(*[F.lit(c) for c in columns])
    return tot.select(F.element_at(names, F.col("a") + 1).alias("feature_a"),
                      F.element_at(names, F.col("b") + 1).alias("feature_b"),
                      n.cast("long").alias("rows"), r.alias("correlation"))
