-- Active loan products: disbursed amount above 0 plus loan limit above 0 (null and NaN count as not).
SELECT customer_id,
       CAST((CASE WHEN max_loan_dsbr_amt > 0 AND NOT isnan(max_loan_dsbr_amt) THEN 1 ELSE 0 END)
          + (CASE WHEN avg_loan_lmt > 0 AND NOT isnan(avg_loan_lmt) THEN 1 ELSE 0 END) AS BIGINT) AS num_active_loans
FROM customer_master
