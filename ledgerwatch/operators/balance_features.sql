-- Balance consistency flags and amount-to-balance ratio per payment.
SELECT txn_id,
  CASE WHEN newbalanceOrig <> oldbalanceOrg - amount THEN 1 ELSE 0 END AS errorBalanceOrig,
  CASE WHEN oldbalanceOrg = 0 THEN 1 ELSE 0 END AS isZeroBalanceOrig,
  CASE WHEN oldbalanceDest = 0 THEN 1 ELSE 0 END AS isZeroBalanceDest,
  amount / CASE WHEN oldbalanceOrg = 0 THEN 0.01 ELSE oldbalanceOrg END AS amountToBalanceRatio,
  CASE WHEN newbalanceDest = oldbalanceDest AND amount > 0 THEN 1 ELSE 0 END AS destBalanceUnchanged
FROM payments
