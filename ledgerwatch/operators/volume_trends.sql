-- Daily volume and alerts from the first to the last day, empty days as zeros.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id), d AS (SELECT DATE '2020-01-01' + CAST(floor(step / 24) AS INTEGER) AS day, amount, alert FROM sv WHERE step IS NOT NULL),
per AS (SELECT day, count(*) AS c, sum(amount) AS s, avg(amount) AS a, count(*) FILTER (WHERE alert = 1) AS h FROM d GROUP BY day),
spine AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM per)
SELECT spine.day, coalesce(c, 0) AS transaction_count, coalesce(s, 0.0) AS total_amount, coalesce(a, 0.0) AS avg_amount,
       coalesce(h, 0) AS high_risk_count, coalesce(100.0 * h / c, 0.0) AS high_risk_pct
FROM spine LEFT JOIN per ON spine.day = per.day
