-- Volume and alerts per hour and per month, empty periods as zeros.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn FROM model_predictions) WHERE rn = 1),
sv AS (SELECT TIMESTAMP '2020-01-01' + to_hours(CAST(p.step AS INTEGER)) AS t, p.amount, lp.prediction AS alert
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id WHERE p.step IS NOT NULL),
per AS (
  SELECT 'hour' AS frequency, t AS start, count(*) AS c, sum(amount) AS s, avg(amount) AS a, count(*) FILTER (WHERE alert = 1) AS h FROM sv GROUP BY t
  UNION ALL
  SELECT 'month', date_trunc('month', t), count(*), sum(amount), avg(amount), count(*) FILTER (WHERE alert = 1) FROM sv GROUP BY date_trunc('month', t)),
spine AS (
  SELECT 'hour' AS frequency, unnest(generate_series(min(t), max(t), INTERVAL 1 HOUR)) AS start FROM sv
  UNION ALL
  SELECT 'month', unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) FROM sv)
SELECT spine.frequency, CASE WHEN spine.frequency = 'month' THEN CAST(last_day(spine.start) AS TIMESTAMP) ELSE spine.start END AS period,
       coalesce(c, 0) AS transaction_count, coalesce(s, 0.0) AS total_amount, coalesce(a, 0.0) AS avg_amount,
       coalesce(h, 0) AS high_risk_count, coalesce(100.0 * h / c, 0.0) AS high_risk_pct
FROM spine LEFT JOIN per ON spine.frequency = per.frequency AND spine.start = per.start
