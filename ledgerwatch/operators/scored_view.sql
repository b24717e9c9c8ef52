-- Each scored payment with its latest model score as a 0-10 risk score, alert and fraud label.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id)
SELECT txn_id, step, "type", amount, nameOrig, nameDest, isFraud, event_time, risk_score, alert, fraud FROM sv
