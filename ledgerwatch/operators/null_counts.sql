-- NULL count per column of the raw payments table.
SELECT column_name, null_count, total_rows FROM (
  UNPIVOT (SELECT count(*) - count(txn_id) AS txn_id, count(*) - count(step) AS step, count(*) - count("type") AS "type",
                  count(*) - count(amount) AS amount, count(*) - count(nameOrig) AS nameOrig,
                  count(*) - count(oldbalanceOrg) AS oldbalanceOrg, count(*) - count(newbalanceOrig) AS newbalanceOrig,
                  count(*) - count(nameDest) AS nameDest, count(*) - count(oldbalanceDest) AS oldbalanceDest,
                  count(*) - count(newbalanceDest) AS newbalanceDest, count(*) - count(isFraud) AS isFraud,
                  count(*) - count(isFlaggedFraud) AS isFlaggedFraud, count(*) - count(event_time) AS event_time,
                  count(*) - count(ingested_at) AS ingested_at
           FROM payments)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count
) CROSS JOIN (SELECT count(*) AS total_rows FROM payments)
