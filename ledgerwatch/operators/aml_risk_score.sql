-- The four AML rules and the 0-10 rule score per payment (DuckDB dialect).
WITH s AS (
  SELECT txn_id, nameOrig, step,
         count(amount) OVER w AS cnt, sum(amount) OVER w AS tot
  FROM payments
  WHERE nameOrig IS NOT NULL AND step IS NOT NULL AND amount IS NOT NULL
  WINDOW w AS (PARTITION BY nameOrig ORDER BY step, txn_id ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING)
), s2 AS (
  SELECT txn_id,
         max(CASE WHEN cnt >= 2 AND tot >= 18000 AND tot / cnt < 9000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY nameOrig ORDER BY step, txn_id ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS structuring_flag
  FROM s
), r AS (
  SELECT nameOrig, step - lag(step) OVER (PARTITION BY nameOrig ORDER BY step, txn_id) AS gap
  FROM payments WHERE nameOrig IS NOT NULL AND step IS NOT NULL
), r2 AS (
  SELECT nameOrig FROM r GROUP BY nameOrig
  HAVING count(*) >= 5 AND count(*) FILTER (WHERE gap > 0 AND gap <= 10) >= 4
), wl AS (SELECT DISTINCT account_id FROM watchlist WHERE account_id IS NOT NULL),
f AS (
  SELECT p.txn_id,
         CASE WHEN p.amount >= 10000 THEN 1 ELSE 0 END AS large_flag,
         coalesce(s2.structuring_flag, 0) AS structuring_flag,
         CASE WHEN p.step IS NOT NULL AND p.nameOrig IN (SELECT nameOrig FROM r2) THEN 1 ELSE 0 END AS rapid_flag,
         CASE WHEN p.nameOrig IN (SELECT account_id FROM wl) OR p.nameDest IN (SELECT account_id FROM wl)
              THEN 1 ELSE 0 END AS watchlist_flag
  FROM payments p LEFT JOIN s2 ON p.txn_id = s2.txn_id
)
SELECT txn_id, large_flag, structuring_flag, rapid_flag, watchlist_flag,
       CAST(least(10, 2 * large_flag + 3 * structuring_flag + 2 * rapid_flag + 3 * watchlist_flag) AS DOUBLE) AS aml_score,
       CASE WHEN least(10, 2 * large_flag + 3 * structuring_flag + 2 * rapid_flag + 3 * watchlist_flag) >= 2
            THEN 1 ELSE 0 END AS is_suspicious
FROM f
