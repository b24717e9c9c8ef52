-- The 100 accounts with most fraud payments as sender plus as receiver.
WITH a AS (SELECT nameOrig AS account FROM payments WHERE isFraud = 1
           UNION ALL SELECT nameDest FROM payments WHERE isFraud = 1),
c AS (SELECT account, count(*) AS fraud_count FROM a WHERE account IS NOT NULL GROUP BY account)
SELECT account, fraud_count, CAST(row_number() OVER (ORDER BY fraud_count DESC, account) AS INTEGER) AS "rank"
FROM c ORDER BY fraud_count DESC, account LIMIT 100
