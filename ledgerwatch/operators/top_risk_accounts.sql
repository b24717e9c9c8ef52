-- The ten senders with the highest mean risk score.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id)
SELECT nameOrig, avg(risk_score) AS avg_risk_score, sum(amount) AS total_amount, count(*) AS transaction_count,
  CAST(row_number() OVER (ORDER BY avg(risk_score) DESC, nameOrig) AS INTEGER) AS "rank"
FROM sv WHERE nameOrig IS NOT NULL GROUP BY nameOrig ORDER BY avg_risk_score DESC, nameOrig LIMIT 10
