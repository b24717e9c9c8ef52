-- Payments of the same sender in the same hour step (NULLs group together).
SELECT txn_id, count(*) OVER (PARTITION BY nameOrig, step) AS txn_count FROM payments
