"""Scores turned into rates that never fall as the score rises (isotonic regression).

Neighbouring scores are pooled while the lower one has the higher or an equal
rate.  Pooling may start anywhere, so each range of scores is pooled by a task
of its own and one task per group pools what is left.  That is little: rates
that rise with every step need ever more rows per step, so n rows leave at most
in the order of n^(2/3) steps.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.ordering import nearest_rows, ranges_needed, split_ranges
from cardlens.session import materialize, ship_package

STEP = ["min_score", "max_score", "rows", "positives"]


def pool_steps(steps: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbouring steps until their rates rise; rates are compared as whole-number fractions."""
    done: list[list] = []
    for low, high, rows, positives in steps.sort_values("min_score")[STEP].itertuples(index=False):
        while done and done[-1][3] * rows >= positives * done[-1][2]:
            low, _, more, hits = done.pop()
            rows, positives = rows + more, positives + hits
        done.append([low, high, rows, positives])
    return pd.DataFrame(done, columns=STEP)


def calibration_steps(rows: DataFrame, by: Sequence[str], score: str, target: str) -> DataFrame:
    """The steps of each group: the rising function of the score that lies closest to the 0/1 target."""
    by = list(by)
    ship_package(rows.sparkSession)
    counts = materialize(rows.groupBy(*by, F.col(score).alias("min_score")).agg(
        F.first(score).alias("max_score"), F.count(F.lit(1)).alias("rows"), F.sum(target).cast("long").alias("positives")))
    schema = counts.select(*by, *STEP).schema

    def pool(keys, steps):
        return pool_steps(steps).assign(**dict(zip(by, keys)))[[*by, *STEP]]

    cut = split_ranges(counts, by, "min_score", max(ranges_needed(counts, by), 1), "_range")
    steps = cut.groupBy(*by, "_range").applyInPandas(pool, schema).groupBy(*by).applyInPandas(pool, schema)
    number = F.row_number().over(Window.partitionBy(*by).orderBy("min_score")).cast("long")
    return steps.select(*by, number.alias("step"), *STEP, (F.col("positives") / F.col("rows")).alias("calibrated"))


def check_steps(steps: DataFrame, rows: DataFrame, by: Sequence[str], score: str, target: str) -> DataFrame:
    """Adds how many other rows fall in each step and their rate; scores below all steps count in the first."""
    by = list(by)
    counts = rows.groupBy(*by, F.col(score).alias("min_score")).agg(F.count(F.lit(1)).alias("_n"), F.sum(target).cast("long").alias("_hits"))
    both = materialize(steps.select(*by, "min_score", "step", F.lit(0).alias("_place")).unionByName(
        counts.withColumn("_place", F.lit(1)), allowMissingColumns=True))
    placed = nearest_rows(both, by, "min_score", "_place", {"_step": (F.col("step").isNotNull(), F.col("step"))}, ranges=ranges_needed(both, by))
    found = placed.where("_place = 1").groupBy(*by, F.coalesce("_step", F.lit(1)).cast("long").alias("step")).agg(
        F.sum("_n").alias("test_rows"), F.sum("_hits").alias("test_positives"))
    out = steps.join(found, [*by, "step"], "left").fillna(0, ["test_rows", "test_positives"])
    return out.withColumn("test_rate", F.try_divide("test_positives", "test_rows"))
