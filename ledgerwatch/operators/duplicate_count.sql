-- Rows, distinct rows over every column but txn_id and ingested_at, and their difference.
WITH d AS (SELECT count(*) AS distinct_rows FROM (
  SELECT DISTINCT step, "type", amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
         newbalanceDest, isFraud, isFlaggedFraud, event_time FROM payments))
SELECT (SELECT count(*) FROM payments) AS total_rows, distinct_rows,
       (SELECT count(*) FROM payments) - distinct_rows AS duplicate_rows FROM d
