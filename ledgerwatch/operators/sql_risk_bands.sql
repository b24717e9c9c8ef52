-- Payments, frauds and fraud share per risk-score band.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id)
SELECT CASE WHEN risk_score < 2 THEN 'LOW' WHEN risk_score < 5 THEN 'MEDIUM' WHEN risk_score < 8 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_band,
  count(*) AS count, sum(fraud) AS fraud_count, round(100.0 * sum(fraud) / count(*), 2) AS fraud_pct
FROM sv GROUP BY 1
