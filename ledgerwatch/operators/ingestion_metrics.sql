-- Silver row count, distinct senders, fraud fraction, mean amount and the data quality score.
WITH silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY step, "type", amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
                                              oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, event_time
                                 ORDER BY txn_id) AS rn
    FROM payments WHERE amount >= 0 AND oldbalanceOrg >= 0) WHERE rn = 1)
SELECT count(*) AS silver_rows, count(DISTINCT nameOrig) AS distinct_senders, avg(isFraud) AS fraud_fraction,
       avg(amount) AS mean_amount,
       1 - (SELECT count(*) FROM payments WHERE step IS NULL) / count(*) AS quality_score
FROM silver
