-- Per calendar day: volume, fraud and alert shares, merchants, busiest hour and largest hourly volume.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id), d AS (SELECT DATE '2020-01-01' + CAST(floor(step / 24) AS INTEGER) AS day, CAST(step % 24 AS INTEGER) AS hour, * FROM sv WHERE step IS NOT NULL),
h AS (SELECT day, hour, count(*) AS c, sum(amount) AS s FROM d GROUP BY day, hour),
pk AS (SELECT day, arg_max(hour, c * 100 - hour) AS peak_hour, max(s) AS peak_volume FROM h GROUP BY day)
SELECT d.day, count(*) AS transaction_count, sum(amount) AS total_volume, avg(amount) AS avg_amount,
  count(*) FILTER (WHERE fraud = 1) AS fraud_count, 100.0 * count(*) FILTER (WHERE fraud = 1) / count(*) AS fraud_pct,
  count(*) FILTER (WHERE alert = 1) AS high_risk_count, 100.0 * count(*) FILTER (WHERE alert = 1) / count(*) AS high_risk_pct,
  count(DISTINCT nameDest) AS merchants, any_value(peak_hour) AS peak_hour, any_value(peak_volume) AS peak_volume
FROM d JOIN pk ON d.day = pk.day GROUP BY d.day
