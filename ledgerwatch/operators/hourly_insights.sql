-- Payments by hour of day with the peak and quietest hour marked.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id), h AS (SELECT CAST(step % 24 AS INTEGER) AS hour, count(*) AS count, sum(amount) AS total_amount,
                  count(*) FILTER (WHERE alert = 1) AS high_risk_count FROM sv WHERE step IS NOT NULL GROUP BY 1)
SELECT hour, count, total_amount, high_risk_count,
  CASE WHEN row_number() OVER (ORDER BY count DESC, hour) = 1 THEN 1 ELSE 0 END AS is_peak,
  CASE WHEN row_number() OVER (ORDER BY count, hour) = 1 THEN 1 ELSE 0 END AS is_quiet
FROM h
