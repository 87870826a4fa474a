"""Feature lists and column groups of the card-propensity model."""

# The 16 stored (base) features, in canonical order.
BASE_FEATURES = [
    "age", "gender", "tenure_to_bank", "avg_casa_this_m",
    "avg_bal_amt_6mtd_fcy_casa", "avg_bal_amt_ytd_fcy_casa",
    "cr_amt_mtd_fcy_casa", "dr_amt_mtd_fcy_casa",
    "cr_amt_qtd_fcy_casa", "dr_amt_qtd_fcy_casa",
    "avg_loan_lmt", "max_loan_lmt", "max_loan_dsbr_amt",
    "avg_loan_duration", "avg_td_last_2m", "sum_td_this_m",
]

# The 13 derived ratio, velocity, gap and interaction features, in canonical order.
RATIO_FEATURES = [
    "debit_credit_ratio", "cash_pressure", "pressure_score", "spend_velocity",
    "txn_velocity", "momentum_score", "casa_trend", "balance_change_ratio",
    "utilization_ratio", "loan_gap", "loan_pressure_ratio", "tenure_x_util",
    "age_x_spend",
]

# The four derived 0/1 flags, in canonical order.
FLAG_FEATURES = ["eligible_by_age", "high_spend_flag", "low_balance_flag", "active_txn_flag"]

ENGINEERED_FEATURES = RATIO_FEATURES + FLAG_FEATURES

# All 33 model inputs, in the positional order used by scoring requests.
FEATURES = BASE_FEATURES + ENGINEERED_FEATURES

LABEL = "target"

# Features the serving model expects as whole numbers.
INTEGER_FEATURES = ["age", "gender"] + FLAG_FEATURES

# Binary features; the other 28 are "non-binary".
BINARY_FEATURES = ["gender"] + FLAG_FEATURES
NON_BINARY_FEATURES = [f for f in FEATURES if f not in BINARY_FEATURES]

INTERACTION_FEATURES = ["tenure_x_util", "age_x_spend"]

# Columns never compared by drift analysis even when both sides have them.
DRIFT_EXCLUDED = ["prediction", "propensity_score", "timestamp", "model_version"]

CHAMPION_MODEL = "card_uptake_gbt"
BASELINE_MODEL = "card_uptake_logit"

# Keys of a scored group in evaluation outputs.
SCORE_GROUP = ["model_name", "model_version", "split"]
MODEL_GROUP = ["model_name", "model_version"]
