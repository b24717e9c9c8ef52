-- Summary of each sender's latest 1,000 earlier arrivals within 24 steps.
WITH h AS (
  SELECT a.txn_id, b.amount, b.step AS bstep, a.step AS astep,
         row_number() OVER (PARTITION BY a.txn_id ORDER BY b.txn_id DESC) AS k
  FROM payments a JOIN payments b ON a.nameOrig = b.nameOrig AND b.txn_id < a.txn_id),
k AS (SELECT txn_id, amount FROM h WHERE k <= 1000 AND amount IS NOT NULL AND bstep IS NOT NULL AND astep IS NOT NULL
        AND astep - bstep <= 24),
s AS (SELECT txn_id, count(*) AS n, sum(amount) AS t, max(amount) AS mx, min(amount) AS mn, stddev_pop(amount) AS sd
      FROM k GROUP BY txn_id)
SELECT p.txn_id, coalesce(n, 0) AS hist_count, coalesce(t, 0.0) AS hist_total,
       coalesce(t / n, 0.0) AS hist_avg, coalesce(mx, 0.0) AS hist_max, coalesce(mn, 0.0) AS hist_min,
       coalesce(sd, 0.0) AS hist_std
FROM payments p LEFT JOIN s ON p.txn_id = s.txn_id
