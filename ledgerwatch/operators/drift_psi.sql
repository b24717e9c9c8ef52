-- Population stability index per money column on ten equal-width baseline bins.
WITH pb AS (SELECT CASE WHEN step < 360 THEN 0 ELSE 1 END AS side, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest
      FROM payments WHERE step IS NOT NULL),
pl AS (UNPIVOT pb ON amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest INTO NAME feature VALUE value),
rg AS (SELECT feature, min(value) AS lo, max(value) AS hi, count(*) AS nb FROM pl WHERE side = 0 GROUP BY feature),
nc AS (SELECT feature, count(*) AS nc FROM pl WHERE side = 1 GROUP BY feature),
bn AS (SELECT pl.feature, side, CASE WHEN hi = lo THEN CASE WHEN value = hi THEN 9 END
                                 WHEN value < lo OR value > hi THEN NULL WHEN value = hi THEN 9
                                 ELSE least(9, CAST(floor((value - lo) / ((hi - lo) / 10)) AS INTEGER)) END AS bin
       FROM pl JOIN rg ON pl.feature = rg.feature),
k AS (SELECT feature, bin, count(*) FILTER (WHERE side = 0) AS kb, count(*) FILTER (WHERE side = 1) AS kc FROM bn WHERE bin IS NOT NULL GROUP BY 1, 2),
g AS (SELECT rg.feature, t.bin, rg.nb, nc.nc FROM rg CROSS JOIN range(0, 10) t(bin) LEFT JOIN nc ON rg.feature = nc.feature),
sh AS (SELECT g.feature, CASE WHEN coalesce(kb, 0) = 0 THEN 0.0001 ELSE kb / nb END AS r,
              CASE WHEN coalesce(kc, 0) = 0 OR nc IS NULL THEN 0.0001 ELSE kc / nc END AS c
       FROM g LEFT JOIN k ON g.feature = k.feature AND g.bin = k.bin),
psi AS (SELECT feature, sum((c - r) * ln(c / r)) AS psi FROM sh GROUP BY feature)
SELECT * FROM psi
