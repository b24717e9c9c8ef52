-- Counts of amount in 50 log bins and step in 30 bins, split by fraud label.
WITH a AS (SELECT isFraud, log10(amount) AS x FROM payments WHERE isFraud IS NOT NULL AND amount > 0),
ar AS (SELECT min(x) AS lo, max(x) AS hi FROM a),
ab AS (SELECT isFraud, CASE WHEN hi = lo THEN 49 ELSE least(49, CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER)) END AS bin FROM a, ar),
s AS (SELECT isFraud, CAST(step AS DOUBLE) AS x FROM payments WHERE isFraud IS NOT NULL AND step IS NOT NULL),
sr AS (SELECT min(x) AS lo, max(x) AS hi FROM s),
sb AS (SELECT isFraud, CASE WHEN hi = lo THEN 29 ELSE least(29, CAST(floor((x - lo) / ((hi - lo) / 30)) AS INTEGER)) END AS bin FROM s, sr)
SELECT 'amount' AS variable, CAST(g.bin AS INTEGER) AS bin, l.isFraud, pow(10, lo + g.bin * (hi - lo) / 50) AS lower,
       pow(10, lo + (g.bin + 1) * (hi - lo) / 50) AS upper, (SELECT count(*) FROM ab WHERE ab.bin = g.bin AND ab.isFraud = l.isFraud) AS count
FROM range(0, 50) g(bin), (SELECT DISTINCT isFraud FROM a) l, ar
UNION ALL
SELECT 'step', CAST(g.bin AS INTEGER), l.isFraud, lo + g.bin * (hi - lo) / 30, lo + (g.bin + 1) * (hi - lo) / 30,
       (SELECT count(*) FROM sb WHERE sb.bin = g.bin AND sb.isFraud = l.isFraud)
FROM range(0, 30) g(bin), (SELECT DISTINCT isFraud FROM s) l, sr
