-- Per exact payment type: count, amounts, alerts and shares.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id)
SELECT "type", count(*) AS count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
  count(*) FILTER (WHERE alert = 1) AS high_risk_count, round(100.0 * count(*) / (SELECT count(*) FROM sv), 2) AS share_pct,
  round(100.0 * count(*) FILTER (WHERE alert = 1) / count(*), 2) AS high_risk_pct
FROM sv GROUP BY "type"
