-- The fixed online heuristic score, fraud flag and risk level of every payment.
WITH s AS (SELECT txn_id, amount IS NOT NULL AND oldbalanceOrg IS NOT NULL AS ok,
  least(1, 0.4 * amount / 10000 + 0.3 * CASE WHEN oldbalanceOrg > 0 THEN amount / (oldbalanceOrg + 1) ELSE 0 END
           + 0.3 * CASE WHEN "type" IN ('TRANSFER', 'CASH_OUT') THEN 1 ELSE 0.3 END) AS sc FROM payments)
SELECT txn_id, CASE WHEN ok THEN sc END AS risk_score, CASE WHEN ok THEN CASE WHEN sc > 0.7 THEN 1 ELSE 0 END END AS is_fraud,
  CASE WHEN ok THEN CASE WHEN sc >= 0.75 THEN 'CRITICAL' WHEN sc >= 0.5 THEN 'HIGH' WHEN sc >= 0.25 THEN 'MEDIUM' ELSE 'LOW' END END AS risk_level,
  CASE WHEN ok THEN 0.85 END AS confidence,
  CASE WHEN ok THEN CASE WHEN sc > 0.7 THEN ['Review transaction history', 'Verify customer identity'] ELSE [] END END AS recommendations
FROM s
