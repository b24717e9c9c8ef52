-- Receiver, step and day roll-ups of raw payments.
SELECT 'receiver' AS level, nameDest AS "key", count(*) AS count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       count(DISTINCT nameOrig) AS distinct_senders FROM payments WHERE nameDest IS NOT NULL GROUP BY nameDest
UNION ALL
SELECT 'step', CAST(step AS VARCHAR), count(*), sum(amount), avg(amount), NULL FROM payments WHERE step IS NOT NULL GROUP BY step
UNION ALL
SELECT 'day', CAST(step // 24 AS VARCHAR), count(*), sum(amount), avg(amount), NULL FROM payments WHERE step IS NOT NULL GROUP BY step // 24
