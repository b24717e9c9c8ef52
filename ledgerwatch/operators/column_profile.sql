-- Count, mean, sample std, min, quartiles and max of each numeric payment column.
WITH l AS (
  UNPIVOT (SELECT CAST(step AS DOUBLE) AS step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
                  CAST(isFraud AS DOUBLE) AS isFraud, CAST(isFlaggedFraud AS DOUBLE) AS isFlaggedFraud FROM payments)
  ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS "min",
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS "max"
FROM l GROUP BY column_name
