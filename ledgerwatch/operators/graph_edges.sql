-- One directed edge per (sender, receiver) pair with total amount and payment count.
SELECT nameOrig AS src, nameDest AS dst, coalesce(sum(amount), 0.0) AS weight, count(*) AS txn_count
FROM payments WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL GROUP BY nameOrig, nameDest
