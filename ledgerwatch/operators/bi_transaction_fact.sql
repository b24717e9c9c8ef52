-- Transaction fact rows with calendar time, balances and risk columns.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id)
SELECT txn_id, TIMESTAMPTZ '2020-01-01 00:00:00+00' + step * INTERVAL 1 HOUR AS transaction_date, "type", amount, nameOrig, nameDest,
  oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, risk_score, alert, isFraud
FROM sv
