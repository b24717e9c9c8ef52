-- Two-sample Kolmogorov-Smirnov test per money column, first against second half of the month.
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
              CASE WHEN least(1.0, greatest(0.0, raw_p)) < 0.05 THEN 1 ELSE 0 END AS drift FROM p)
SELECT * FROM ks
