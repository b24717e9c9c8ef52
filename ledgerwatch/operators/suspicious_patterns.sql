-- Three pattern tests on alerted payments.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id), a AS (SELECT * FROM sv WHERE alert = 1),
t AS (SELECT "type", count(*) AS c FROM a WHERE "type" IS NOT NULL GROUP BY "type" ORDER BY c DESC, "type" LIMIT 1),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE amount < 1000) AS small, stddev_samp(step) AS step_std FROM a)
SELECT CASE WHEN n > 0 THEN small / n END AS small_share, CASE WHEN n > 0 AND small / n > 0.30 THEN 1 ELSE 0 END AS many_small,
  t."type" AS top_type, CASE WHEN n > 0 THEN t.c / n END AS top_type_share,
  CASE WHEN n > 0 AND t.c / n > 0.5 THEN 1 ELSE 0 END AS dominant_type, step_std,
  CASE WHEN n > 10 AND step_std < 100 THEN 1 ELSE 0 END AS clustered
FROM s LEFT JOIN t ON true
