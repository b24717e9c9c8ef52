-- Money and fraud between the ten busiest senders and the ten busiest receivers.
WITH s AS (SELECT nameOrig FROM payments WHERE nameOrig IS NOT NULL GROUP BY nameOrig ORDER BY count(*) DESC, nameOrig LIMIT 10),
d AS (SELECT nameDest FROM payments WHERE nameDest IS NOT NULL GROUP BY nameDest ORDER BY count(*) DESC, nameDest LIMIT 10)
SELECT nameOrig, nameDest, sum(amount) AS total_amount, coalesce(sum(isFraud), 0) AS fraud_count, count(*) AS txn_count
FROM payments WHERE nameOrig IN (SELECT * FROM s) AND nameDest IN (SELECT * FROM d) GROUP BY nameOrig, nameDest
