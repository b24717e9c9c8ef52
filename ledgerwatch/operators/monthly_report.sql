-- Per calendar month: totals, daily averages over the month's days, fraud share, merchants and users.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id), d AS (SELECT CAST(date_trunc('month', DATE '2020-01-01' + CAST(floor(step / 24) AS INTEGER)) AS DATE) AS month_start, *
           FROM sv WHERE step IS NOT NULL),
m AS (SELECT month_start, nameDest, avg(risk_score) AS r FROM d WHERE nameDest IS NOT NULL GROUP BY month_start, nameDest),
hm AS (SELECT month_start, count(*) FILTER (WHERE r > 5 AND r <= 8) AS high_merchants FROM m GROUP BY month_start)
SELECT d.month_start, count(*) AS transaction_count, sum(amount) AS total_volume,
  count(*) / day(last_day(d.month_start)) AS daily_avg_count, sum(amount) / day(last_day(d.month_start)) AS daily_avg_volume,
  count(*) FILTER (WHERE fraud = 1) AS fraud_count, 100.0 * count(*) FILTER (WHERE fraud = 1) / count(*) AS fraud_pct,
  count(DISTINCT nameDest) AS merchants, any_value(coalesce(high_merchants, 0)) AS high_merchants, count(DISTINCT nameOrig) AS users,
  count(*) / count(DISTINCT nameOrig) AS avg_txn_per_user
FROM d LEFT JOIN hm ON d.month_start = hm.month_start GROUP BY d.month_start
