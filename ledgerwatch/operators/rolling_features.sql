-- Per-sender range windows over steps [s - W, s] for W = 1, 24 and 168 on silver payments.
WITH silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY step, "type", amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
                                              oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, event_time
                                 ORDER BY txn_id) AS rn
    FROM payments WHERE amount >= 0 AND oldbalanceOrg >= 0) WHERE rn = 1), r AS (SELECT * FROM silver WHERE nameOrig IS NOT NULL AND step IS NOT NULL)
SELECT a.txn_id,
  count(*) FILTER (WHERE b.step >= a.step - 1) AS cnt_1h, sum(b.amount) FILTER (WHERE b.step >= a.step - 1) AS sum_1h,
  avg(b.amount) FILTER (WHERE b.step >= a.step - 1) AS avg_1h, max(b.amount) FILTER (WHERE b.step >= a.step - 1) AS max_1h,
  count(*) FILTER (WHERE b.step >= a.step - 24) AS cnt_24h, sum(b.amount) FILTER (WHERE b.step >= a.step - 24) AS sum_24h,
  avg(b.amount) FILTER (WHERE b.step >= a.step - 24) AS avg_24h,
  stddev_samp(b.amount) FILTER (WHERE b.step >= a.step - 24) AS std_24h,
  count(*) AS cnt_168h, sum(b.amount) AS sum_168h, count(DISTINCT b.nameDest) AS dest_168h
FROM r a JOIN r b ON a.nameOrig = b.nameOrig AND b.step BETWEEN a.step - 168 AND a.step
GROUP BY a.txn_id
