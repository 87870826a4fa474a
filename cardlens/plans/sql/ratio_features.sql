-- The 13 ratio, velocity, gap and interaction features of each distinct customer row.
SELECT DISTINCT customer_id, split, debit_credit_ratio, cash_pressure, pressure_score, spend_velocity, txn_velocity,
       momentum_score, casa_trend, balance_change_ratio, utilization_ratio, loan_gap, loan_pressure_ratio,
       tenure_x_util, age_x_spend
FROM (%(ratio_columns)s) r
