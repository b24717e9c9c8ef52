-- Batches whose positive-prediction rate departs more than two deviations from the recent window.
WITH o AS (SELECT *, row_number() OVER (ORDER BY scored_at, prediction_id) AS g FROM model_predictions),
e AS (SELECT batch_id, max(g) AS e, avg(prediction) AS batch_rate FROM o GROUP BY batch_id),
w AS (SELECT e.batch_id, any_value(e.batch_rate) AS batch_rate, count(*) AS n, avg(o.prediction) AS w
      FROM e JOIN o ON o.g > e.e - 1000 AND o.g <= e.e GROUP BY e.batch_id)
SELECT batch_id, batch_rate, w AS window_rate,
  CASE WHEN n >= 100 THEN (batch_rate - w) / (sqrt(w * (1 - w)) + 1e-10) END AS z_score,
  CASE WHEN n >= 100 AND abs((batch_rate - w) / (sqrt(w * (1 - w)) + 1e-10)) > 2 THEN 1 ELSE 0 END AS anomaly
FROM w
