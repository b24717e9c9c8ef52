-- Ten metric-value rows of detection performance.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id), c AS (SELECT count(*) AS t, count(*) FILTER (WHERE fraud = 1) AS f, count(*) FILTER (WHERE fraud = 1 AND alert = 1) AS tp,
                  count(*) FILTER (WHERE fraud = 0 AND alert = 1) AS fp, count(*) FILTER (WHERE fraud = 1 AND alert = 0) AS fn,
                  count(*) FILTER (WHERE alert = 1) AS a FROM sv)
SELECT * FROM (VALUES ('total_transactions', (SELECT CAST(t AS DOUBLE) FROM c)), ('total_fraud', (SELECT CAST(f AS DOUBLE) FROM c)),
  ('detected_fraud', (SELECT CAST(tp AS DOUBLE) FROM c)), ('false_positives', (SELECT CAST(fp AS DOUBLE) FROM c)),
  ('true_positives', (SELECT CAST(tp AS DOUBLE) FROM c)), ('false_negatives', (SELECT CAST(fn AS DOUBLE) FROM c)),
  ('detection_rate', (SELECT coalesce(100.0 * tp / nullif(f, 0), 0) FROM c)),
  ('false_positive_rate', (SELECT coalesce(100.0 * fp / nullif(t, 0), 0) FROM c)),
  ('precision', (SELECT coalesce(100.0 * tp / nullif(a, 0), 0) FROM c)),
  ('recall', (SELECT coalesce(100.0 * tp / nullif(f, 0), 0) FROM c))) AS v(metric, value)
