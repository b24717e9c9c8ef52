-- Detection rate, false positives over all payments and precision, in percent.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id)
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE fraud = 1) AS total_fraud,
  count(*) FILTER (WHERE fraud = 1 AND alert = 1) AS detected_fraud, count(*) FILTER (WHERE fraud = 0 AND alert = 1) AS false_positives,
  coalesce(round(100.0 * count(*) FILTER (WHERE fraud = 1 AND alert = 1) / nullif(count(*) FILTER (WHERE fraud = 1), 0), 2), 0) AS detection_rate_pct,
  coalesce(round(100.0 * count(*) FILTER (WHERE fraud = 0 AND alert = 1) / nullif(count(*), 0), 2), 0) AS false_positive_rate_pct,
  coalesce(round(100.0 * count(*) FILTER (WHERE fraud = 1 AND alert = 1) / nullif(count(*) FILTER (WHERE alert = 1), 0), 2), 0) AS precision_pct
FROM sv
