-- Per money column: KS test, PSI, both means, their percent change and the overall drift verdict.
WITH b AS (SELECT CASE WHEN step < 360 THEN 0 ELSE 1 END AS side, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest
      FROM payments WHERE step IS NOT NULL),
l AS (UNPIVOT b ON amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest INTO NAME feature VALUE value),
v AS (SELECT feature, value, count(*) FILTER (WHERE side = 0) AS cb, count(*) FILTER (WHERE side = 1) AS cc FROM l GROUP BY 1, 2),
c AS (SELECT feature, sum(cb) OVER (PARTITION BY feature ORDER BY value) AS fb, sum(cc) OVER (PARTITION BY feature ORDER BY value) AS fc,
             sum(cb) OVER (PARTITION BY feature) AS n, sum(cc) OVER (PARTITION BY feature) AS m FROM v),
d AS (SELECT feature, CASE WHEN any_value(n) > 0 AND any_value(m) > 0 THEN max(abs(fb / n - fc / m)) END AS ks_statistic,
             any_value(n) AS n, any_value(m) AS m FROM c GROUP BY feature),
q AS (SELECT feature, ks_statistic, ks_statistic * sqrt(n * m / (n + m)) AS lam FROM d),
p AS (SELECT feature, ks_statistic, CASE WHEN ks_statistic IS NULL THEN NULL WHEN lam <= 0 THEN 1.0
        WHEN lam < 1 THEN 1 - sqrt(2 * pi()) / lam * (SELECT sum(exp(-((2 * k - 1) * (2 * k - 1)) * pi() * pi() / (8 * lam * lam))) FROM range(1, 101) t(k))
        ELSE 2 * (SELECT sum(pow(-1, k - 1) * exp(-2 * k * k * lam * lam)) FROM range(1, 101) t(k)) END AS raw_p FROM q),
ks AS (SELECT feature, ks_statistic, least(1.0, greatest(0.0, raw_p)) AS p_value,
              CASE WHEN least(1.0, greatest(0.0, raw_p)) < 0.05 THEN 1 ELSE 0 END AS drift FROM p), pb AS (SELECT CASE WHEN step < 360 THEN 0 ELSE 1 END AS side, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest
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
psi AS (SELECT feature, sum((c - r) * ln(c / r)) AS psi FROM sh GROUP BY feature),
mn AS (SELECT feature, avg(value) FILTER (WHERE side = 0) AS ref_mean, avg(value) FILTER (WHERE side = 1) AS cur_mean FROM l GROUP BY feature)
SELECT ks.feature, ks_statistic, p_value, drift, psi, ref_mean, cur_mean, 100 * (cur_mean - ref_mean) / (ref_mean + 1e-10) AS mean_change_pct,
  max(drift) OVER () AS any_drift
FROM ks LEFT JOIN psi ON ks.feature = psi.feature LEFT JOIN mn ON ks.feature = mn.feature
