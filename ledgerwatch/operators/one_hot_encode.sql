-- Type vocabulary of the first half of the month and each payment's one-hot vector against it.
WITH v AS (SELECT list(DISTINCT "type" ORDER BY "type") AS vocabulary FROM payments WHERE step < 360 AND "type" IS NOT NULL)
SELECT txn_id, vocabulary, list_transform(vocabulary, lambda x: CASE WHEN x = p."type" THEN 1 ELSE 0 END) AS type_vector
FROM payments p, v
