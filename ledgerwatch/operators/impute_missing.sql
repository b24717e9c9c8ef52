-- NULL money values replaced by the column median, NULL type by its most frequent value (smallest on tie).
WITH m AS (SELECT median(amount) a, median(oldbalanceOrg) ob, median(newbalanceOrig) nb, median(oldbalanceDest) od,
                  median(newbalanceDest) nd FROM payments),
t AS (SELECT "type" AS mt FROM payments WHERE "type" IS NOT NULL GROUP BY "type" ORDER BY count(*) DESC, "type" LIMIT 1)
SELECT txn_id, coalesce(p."type", t.mt) AS "type", coalesce(amount, a) AS amount, coalesce(oldbalanceOrg, ob) AS oldbalanceOrg,
       coalesce(newbalanceOrig, nb) AS newbalanceOrig, coalesce(oldbalanceDest, od) AS oldbalanceDest,
       coalesce(newbalanceDest, nd) AS newbalanceDest
FROM payments p, m, t
