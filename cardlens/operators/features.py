"""Engineered features: ratios, velocities, gaps, interactions and 0/1 flags.

Ratios follow one rule: a zero denominator gives 0.0 and a null or NaN
operand gives null.  Flag thresholds are fitted on the training split only,
as exact interpolated quantiles computed without a one-task aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import safe_ratio
from cardlens.operators.ordering import exact_quantiles

CM, DM = "cr_amt_mtd_fcy_casa", "dr_amt_mtd_fcy_casa"
CQ, DQ = "cr_amt_qtd_fcy_casa", "dr_amt_qtd_fcy_casa"
B6, BY = "avg_bal_amt_6mtd_fcy_casa", "avg_bal_amt_ytd_fcy_casa"


def clean(c: str | Column) -> Column:
    """The value as a double with NaN turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def ratio_columns() -> dict[str, Column]:
    """The 13 ratio, velocity, gap and interaction features as expressions over the base columns."""
    spend = safe_ratio(DM, DQ)
    txn = safe_ratio(CM, CQ)
    util = safe_ratio(DM, BY)
    return {
        "debit_credit_ratio": safe_ratio(DM, CM),
        "cash_pressure": safe_ratio(BY, DM),
        "pressure_score": clean(DQ) - clean(CQ),
        "spend_velocity": spend,
        "txn_velocity": txn,
        "momentum_score": (spend + txn) / 2.0,
        "casa_trend": safe_ratio("avg_casa_this_m", B6),
        "balance_change_ratio": safe_ratio(BY, B6),
        "utilization_ratio": util,
        "loan_gap": clean("max_loan_lmt") - clean("avg_loan_lmt"),
        "loan_pressure_ratio": safe_ratio("max_loan_dsbr_amt", "avg_loan_lmt"),
        "tenure_x_util": clean("tenure_to_bank") * util,
        "age_x_spend": clean("age") * spend,
    }


def add_ratio_features(df: DataFrame) -> DataFrame:
    return df.withColumns(ratio_columns())


# Flag rules: age band of eligibility, and the quantiles that define the spend and balance thresholds.
ELIGIBLE_AGE = (22, 60)
SPEND_QUANTILE = 0.5
BALANCE_QUANTILE = 0.25


def flag_thresholds(train: DataFrame) -> DataFrame:
    """One row: spend_threshold (median debit) and balance_threshold (25th percentile CASA) of ``train``."""
    long = train.select(F.explode(F.array(
        F.struct(F.lit("spend").alias("k"), clean(DM).alias("v")),
        F.struct(F.lit("balance").alias("k"), clean("avg_casa_this_m").alias("v")))).alias("x")).select("x.*")
    counts = long.where(F.col("v").isNotNull()).groupBy("k", "v").agg(F.count(F.lit(1)).alias("c"))
    q = exact_quantiles(counts, ["k"], "v", "c", [SPEND_QUANTILE, BALANCE_QUANTILE])
    q = q.where(((F.col("k") == "spend") & (F.col("q_index") == 0)) | ((F.col("k") == "balance") & (F.col("q_index") == 1)))
    one = q.agg(F.max(F.when(F.col("k") == "spend", F.col("quantile"))).alias("spend_threshold"),
                F.max(F.when(F.col("k") == "balance", F.col("quantile"))).alias("balance_threshold"))
    return one


def flag_columns(spend_threshold: Column, balance_threshold: Column) -> dict[str, Column]:
    lo, hi = ELIGIBLE_AGE
    age = clean("age")
    flags = {
        "eligible_by_age": (age >= lo) & (age <= hi),
        "high_spend_flag": clean(DM) > spend_threshold,
        "low_balance_flag": clean("avg_casa_this_m") < balance_threshold,
        "active_txn_flag": (clean(CM) + clean(DM)) > 0,
    }
    return {k: F.coalesce(v, F.lit(False)).cast("long") for k, v in flags.items()}


def fitted_thresholds(train: DataFrame) -> tuple[float | None, float | None]:
    """The two fitted thresholds as numbers (a one-row aggregate brought to the driver)."""
    row = flag_thresholds(train).first()
    return (row["spend_threshold"], row["balance_threshold"]) if row else (None, None)


def add_flag_features(df: DataFrame, spend: float | None, balance: float | None) -> DataFrame:
    """Adds the four flags and the two thresholds as constant columns."""
    s, b = F.lit(spend).cast("double"), F.lit(balance).cast("double")
    return df.withColumns(flag_columns(s, b)).withColumns({"spend_threshold": s, "balance_threshold": b})


def engineer(df: DataFrame, train: DataFrame) -> DataFrame:
    """Adds the 17 engineered features; flag thresholds come from ``train``."""
    spend, balance = fitted_thresholds(train)
    return add_flag_features(add_ratio_features(df), spend, balance)
