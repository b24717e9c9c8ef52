-- Pearson correlation of every ordered pair of numeric payment columns.
WITH c AS (SELECT CAST(step AS DOUBLE) AS step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
                  CAST(isFraud AS DOUBLE) AS isFraud, CAST(isFlaggedFraud AS DOUBLE) AS isFlaggedFraud, row_number() OVER () AS rid FROM payments),
l AS (UNPIVOT c ON step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud INTO NAME col VALUE v),
p AS (SELECT a.col AS x, b.col AS y, regr_count(b.v, a.v) AS n, regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy, regr_sxy(b.v, a.v) AS sxy
      FROM l a JOIN l b ON a.rid = b.rid GROUP BY 1, 2)
SELECT x, y, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS correlation FROM p
