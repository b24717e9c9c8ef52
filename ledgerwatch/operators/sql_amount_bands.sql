-- Payments, frauds and fraud share per amount band of silver payments.
WITH silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY step, "type", amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
                                              oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, event_time
                                 ORDER BY txn_id) AS rn
    FROM payments WHERE amount >= 0 AND oldbalanceOrg >= 0) WHERE rn = 1)
SELECT CASE WHEN amount < 1000 THEN 'under_1k' WHEN amount < 10000 THEN '1k_10k' WHEN amount < 50000 THEN '10k_50k' ELSE 'over_50k' END AS amount_band,
  count(*) AS count, coalesce(sum(isFraud), 0) AS fraud_count, round(100.0 * coalesce(sum(isFraud), 0) / count(*), 2) AS fraud_pct
FROM silver GROUP BY 1
