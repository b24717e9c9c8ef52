-- Offline indicator features of each silver payment.
WITH silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY step, "type", amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
                                              oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, event_time
                                 ORDER BY txn_id) AS rn
    FROM payments WHERE amount >= 0 AND oldbalanceOrg >= 0) WHERE rn = 1)
SELECT txn_id, CASE WHEN amount > 10000 THEN 1 ELSE 0 END AS is_large_transaction,
  CASE WHEN "type" IN ('CASH_IN', 'CASH_OUT') THEN 1 ELSE 0 END AS is_cash_transaction,
  amount / (oldbalanceOrg + 1) AS orig_balance_ratio, amount / (oldbalanceDest + 1) AS dest_balance_ratio,
  CASE WHEN newbalanceOrig <> oldbalanceOrg - amount OR newbalanceDest <> oldbalanceDest + amount THEN 1 ELSE 0 END AS balance_mismatch,
  CASE WHEN oldbalanceOrg = 0 THEN 1 ELSE 0 END AS is_zero_orig_before,
  CASE WHEN newbalanceOrig = 0 THEN 1 ELSE 0 END AS is_zero_orig_after,
  CASE WHEN oldbalanceDest = 0 THEN 1 ELSE 0 END AS is_zero_dest_before,
  CASE WHEN newbalanceDest = 0 THEN 1 ELSE 0 END AS is_zero_dest_after
FROM silver
