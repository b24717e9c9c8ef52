-- Per merchant health score, level, fraud share and recommendations.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id),
prof AS (SELECT nameDest, count(*) AS transaction_count, avg(risk_score) AS avg_risk_score,
                count(*) FILTER (WHERE fraud = 1) / count(*) AS fraud_rate, median(amount) AS typical_amount
         FROM sv WHERE nameDest IS NOT NULL GROUP BY nameDest)
SELECT nameDest, least(100, greatest(0, 100 - 500 * fraud_rate - 10 * greatest(0, avg_risk_score - 5))) AS health_score,
  CASE WHEN avg_risk_score >= 7 THEN 'HIGH' WHEN avg_risk_score >= 4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
  100 * fraud_rate AS fraud_pct, typical_amount AS average_amount,
  CASE WHEN fraud_rate <= 0.05 AND avg_risk_score <= 6 AND transaction_count >= 10 THEN ['normal']
       ELSE list_filter([CASE WHEN fraud_rate > 0.05 THEN 'enhanced_monitoring' END,
                         CASE WHEN avg_risk_score > 6 THEN 'review_risk_controls' END,
                         CASE WHEN transaction_count < 10 THEN 'insufficient_history' END], lambda x: x IS NOT NULL) END AS recommendations
FROM prof
