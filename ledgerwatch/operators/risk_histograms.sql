-- Counts of the sender's balance change in 50 log bins and of the risk score in 50 bins, for both fraud labels.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn FROM model_predictions) WHERE rn = 1),
v AS (
  SELECT 'balance_change' AS variable, isFraud, log10(oldbalanceOrg - newbalanceOrig) AS x FROM payments WHERE isFraud IS NOT NULL AND oldbalanceOrg - newbalanceOrig > 0
  UNION ALL
  SELECT 'risk_score', p.isFraud, lp.score * 10 FROM payments p JOIN lp ON p.txn_id = lp.txn_id WHERE p.isFraud IS NOT NULL AND lp.score IS NOT NULL),
r AS (SELECT variable, min(x) AS lo, max(x) AS hi FROM v GROUP BY variable),
b AS (SELECT v.variable, isFraud, CASE WHEN hi = lo THEN 49 ELSE least(49, CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER)) END AS bin FROM v JOIN r ON v.variable = r.variable),
n AS (SELECT variable, bin, isFraud, count(*) AS n FROM b GROUP BY ALL),
e AS (SELECT r.variable, CAST(g.i AS INTEGER) AS bin, CAST(f.i AS INTEGER) AS isFraud, lo + g.i * (hi - lo) / 50 AS a, lo + (g.i + 1) * (hi - lo) / 50 AS z
      FROM r, range(0, 50) g(i), range(0, 2) f(i))
SELECT e.variable, e.bin, e.isFraud, CASE WHEN e.variable = 'risk_score' THEN a ELSE pow(10, a) END AS lower,
       CASE WHEN e.variable = 'risk_score' THEN z ELSE pow(10, z) END AS upper, coalesce(n.n, 0) AS count
FROM e LEFT JOIN n ON e.variable = n.variable AND e.bin = n.bin AND e.isFraud = n.isFraud
