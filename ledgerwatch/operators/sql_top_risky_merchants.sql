-- The 20 receivers with at least ten payments and the highest mean risk.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id)
SELECT nameDest, count(*) AS count, sum(amount) AS total_amount, avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score,
  sum(fraud) AS fraud_count, round(100.0 * sum(fraud) / count(*), 2) AS fraud_pct
FROM sv WHERE nameDest IS NOT NULL GROUP BY nameDest HAVING count(*) >= 10 ORDER BY avg_risk_score DESC, nameDest LIMIT 20
