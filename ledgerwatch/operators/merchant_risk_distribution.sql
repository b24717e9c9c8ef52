-- Per receiver risk, volume and alert figures with a risk category.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id)
SELECT nameDest, avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score, count(*) AS transaction_count,
  count(*) FILTER (WHERE alert = 1) AS high_risk_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
  count(*) AS unique_transactions, 100.0 * count(*) FILTER (WHERE alert = 1) / count(*) AS high_risk_rate,
  CASE WHEN avg(risk_score) > 0 AND avg(risk_score) <= 2 THEN 'LOW' WHEN avg(risk_score) > 2 AND avg(risk_score) <= 5 THEN 'MEDIUM'
       WHEN avg(risk_score) > 5 AND avg(risk_score) <= 8 THEN 'HIGH' WHEN avg(risk_score) > 8 AND avg(risk_score) <= 10 THEN 'CRITICAL' END AS risk_category
FROM sv WHERE nameDest IS NOT NULL GROUP BY nameDest
