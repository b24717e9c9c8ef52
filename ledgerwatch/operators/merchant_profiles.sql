-- One risk profile per receiving merchant.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id), r AS (SELECT *, CAST(step % 24 AS INTEGER) AS hour FROM sv WHERE nameDest IS NOT NULL),
tt AS (SELECT nameDest, list("type" ORDER BY c DESC, "type") AS l FROM
       (SELECT nameDest, "type", count(*) AS c FROM r WHERE "type" IS NOT NULL GROUP BY 1, 2) GROUP BY nameDest),
th AS (SELECT nameDest, list(hour ORDER BY c DESC, hour) AS l FROM
       (SELECT nameDest, hour, count(*) AS c FROM r WHERE hour IS NOT NULL GROUP BY 1, 2) GROUP BY nameDest)
SELECT r.nameDest, count(*) AS transaction_count, sum(amount) AS total_amount, avg(risk_score) AS avg_risk_score,
  count(*) FILTER (WHERE fraud = 1) / count(*) AS fraud_rate, count(*) FILTER (WHERE fraud = 1) AS fraud_incidents,
  median(amount) AS typical_amount, coalesce(any_value(tt.l)[1:3], []) AS top_types, coalesce(any_value(th.l)[1:3], []) AS top_hours
FROM r LEFT JOIN tt ON r.nameDest = tt.nameDest LEFT JOIN th ON r.nameDest = th.nameDest GROUP BY r.nameDest
