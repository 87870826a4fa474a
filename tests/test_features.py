"""Engineered features on a worked example customer, and flag thresholds fitted on training rows only."""

import numpy as np
import pandas as pd

from cardlens.operators import features as fe

# A customer with round numbers, made up for this test, and the features worked out by hand.
EXAMPLE = {"age": 40, "gender": 0, "tenure_to_bank": 5.0, "avg_casa_this_m": 300.0, "avg_bal_amt_6mtd_fcy_casa": 200.0,
           "avg_bal_amt_ytd_fcy_casa": 100.0, "cr_amt_mtd_fcy_casa": 80.0, "dr_amt_mtd_fcy_casa": 400.0,
           "cr_amt_qtd_fcy_casa": 320.0, "dr_amt_qtd_fcy_casa": 800.0, "avg_loan_lmt": 1000.0, "max_loan_lmt": 1500.0,
           "max_loan_dsbr_amt": 250.0, "avg_loan_duration": 12.0, "avg_td_last_2m": 10.0, "sum_td_this_m": 20.0}
EXPECTED = {"debit_credit_ratio": 5.0, "cash_pressure": 0.25, "pressure_score": 480.0, "spend_velocity": 0.5,
            "txn_velocity": 0.25, "momentum_score": 0.375, "casa_trend": 1.5, "balance_change_ratio": 0.5,
            "utilization_ratio": 4.0, "loan_gap": 500.0, "loan_pressure_ratio": 0.25, "tenure_x_util": 20.0, "age_x_spend": 20.0}


def test_example_row(spark):
    df = spark.createDataFrame(pd.DataFrame([EXAMPLE]))
    row = fe.add_ratio_features(df).first()
    for name, value in EXPECTED.items():
        assert abs(row[name] - value) < 1e-5 * abs(value), (name, row[name], value)


def test_zero_denominators_and_missing_operands(spark):
    base = dict(EXAMPLE)
    zero = dict(base, dr_amt_mtd_fcy_casa=0.0, avg_loan_lmt=0.0)
    nan = dict(base, cr_amt_mtd_fcy_casa=float("nan"))
    df = spark.createDataFrame(pd.DataFrame([zero, nan]))
    a, b = fe.add_ratio_features(df).collect()
    assert a.cash_pressure == 0.0 and a.loan_pressure_ratio == 0.0 and a.spend_velocity == 0.0
    assert b.debit_credit_ratio is None and b.txn_velocity is None and b.momentum_score is None


def test_flag_thresholds_use_training_rows_only(spark):
    rng = np.random.default_rng(5)
    train = pd.DataFrame({"dr_amt_mtd_fcy_casa": rng.normal(100, 10, 101), "avg_casa_this_m": rng.normal(50, 5, 101)})
    other = pd.DataFrame({"dr_amt_mtd_fcy_casa": [1e9] * 50, "avg_casa_this_m": [1e9] * 50})
    train.loc[3, "dr_amt_mtd_fcy_casa"] = np.nan
    spend, balance = fe.fitted_thresholds(spark.createDataFrame(train))
    assert abs(spend - np.nanquantile(train["dr_amt_mtd_fcy_casa"], 0.5)) < 1e-9
    assert abs(balance - np.quantile(train["avg_casa_this_m"], 0.25)) < 1e-9
    both = pd.concat([train, other], ignore_index=True)
    both["age"], both["cr_amt_mtd_fcy_casa"] = 30, 1.0
    flags = fe.add_flag_features(spark.createDataFrame(both), spend, balance).toPandas()
    assert (flags.loc[101:, "high_spend_flag"] == 1).all() and (flags.loc[101:, "low_balance_flag"] == 0).all()
    assert flags.loc[3, "high_spend_flag"] == 0
