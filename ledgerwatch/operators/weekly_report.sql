-- Per Monday-to-Sunday week: totals, daily averages over seven days, fraud share and busiest day.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id), d AS (SELECT DATE '2020-01-01' + CAST(floor(step / 24) AS INTEGER) AS day, * FROM sv WHERE step IS NOT NULL),
w AS (SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, * FROM d),
bd AS (SELECT week_start, day, count(*) AS c FROM w GROUP BY week_start, day),
b AS (SELECT week_start, arg_max(day, c * 100000 - (day - DATE '2020-01-01')) AS busiest_day FROM bd GROUP BY week_start)
SELECT w.week_start, count(*) AS transaction_count, sum(amount) AS total_volume, count(*) / 7.0 AS daily_avg_count,
  sum(amount) / 7.0 AS daily_avg_volume, count(*) FILTER (WHERE fraud = 1) AS fraud_count,
  100.0 * count(*) FILTER (WHERE fraud = 1) / count(*) AS fraud_pct, any_value(busiest_day) AS busiest_day
FROM w JOIN b ON w.week_start = b.week_start GROUP BY w.week_start
