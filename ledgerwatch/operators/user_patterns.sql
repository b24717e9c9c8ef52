-- Per sender counts, amounts, most common type and high-risk share.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id), t AS (SELECT nameOrig, "type", row_number() OVER (PARTITION BY nameOrig ORDER BY count(*) DESC, "type") AS r
           FROM sv WHERE nameOrig IS NOT NULL AND "type" IS NOT NULL GROUP BY nameOrig, "type")
SELECT s.nameOrig, count(*) AS transaction_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
  stddev_samp(amount) AS std_amount, any_value(t."type") AS most_common_type, count(*) FILTER (WHERE alert = 1) AS high_risk_count,
  100.0 * count(*) FILTER (WHERE alert = 1) / count(*) AS high_risk_pct
FROM sv s LEFT JOIN t ON s.nameOrig = t.nameOrig AND t.r = 1
WHERE s.nameOrig IS NOT NULL GROUP BY s.nameOrig
