-- Statistics of the latest 1,000 predictions as of each batch's last prediction.
WITH o AS (SELECT *, row_number() OVER (ORDER BY scored_at, prediction_id) AS g FROM model_predictions),
e AS (SELECT batch_id, max(g) AS e FROM o GROUP BY batch_id)
SELECT e.batch_id, count(*) AS window_rows, avg(prediction) AS positive_rate, sum(prediction) AS positives, avg(score) AS score_mean,
  stddev_pop(score) AS score_std, quantile_cont(score, 0.25) AS score_p25, quantile_cont(score, 0.5) AS score_p50,
  quantile_cont(score, 0.75) AS score_p75, quantile_cont(score, 0.95) AS score_p95
FROM e JOIN o ON o.g > e.e - 1000 AND o.g <= e.e GROUP BY e.batch_id
