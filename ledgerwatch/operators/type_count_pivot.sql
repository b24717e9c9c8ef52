-- Per sender, the count of each exact payment type in silver.
WITH silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY step, "type", amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
                                              oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, event_time
                                 ORDER BY txn_id) AS rn
    FROM payments WHERE amount >= 0 AND oldbalanceOrg >= 0) WHERE rn = 1)
SELECT nameOrig, count(*) FILTER (WHERE "type" = 'CASH_IN') AS type_count_CASH_IN,
  count(*) FILTER (WHERE "type" = 'CASH_OUT') AS type_count_CASH_OUT, count(*) FILTER (WHERE "type" = 'DEBIT') AS type_count_DEBIT,
  count(*) FILTER (WHERE "type" = 'PAYMENT') AS type_count_PAYMENT, count(*) FILTER (WHERE "type" = 'TRANSFER') AS type_count_TRANSFER
FROM silver WHERE nameOrig IS NOT NULL GROUP BY nameOrig
