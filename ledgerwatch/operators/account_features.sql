-- Per-sender activity and fraud history joined back to each silver payment.
WITH silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY step, "type", amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
                                              oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, event_time
                                 ORDER BY txn_id) AS rn
    FROM payments WHERE amount >= 0 AND oldbalanceOrg >= 0) WHERE rn = 1), a AS (
  SELECT nameOrig, count(*) AS c, count(DISTINCT nameDest) AS d, sum(amount) AS t, avg(amount) AS m,
         coalesce(sum(isFraud), 0) AS f FROM silver WHERE nameOrig IS NOT NULL GROUP BY nameOrig)
SELECT s.txn_id, a.c AS account_txn_count, a.d AS account_unique_dests, a.t AS account_total_amount,
       a.m AS account_avg_amount, a.f AS account_fraud_count, a.f / a.c AS account_fraud_rate, a.d / a.c AS account_fan_out
FROM silver s LEFT JOIN a ON s.nameOrig = a.nameOrig
