-- Mean, median, sample std and quantiles of the risk score.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id)
SELECT avg(risk_score) AS mean, median(risk_score) AS median, stddev_samp(risk_score) AS std,
  quantile_cont(risk_score, 0.25) AS p25, quantile_cont(risk_score, 0.5) AS p50, quantile_cont(risk_score, 0.75) AS p75,
  quantile_cont(risk_score, 0.95) AS p95
FROM sv
