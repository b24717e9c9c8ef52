-- Each merchant's fraud rate, mean risk and typical amount against industry benchmarks, in percent.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id),
prof AS (SELECT nameDest, count(*) AS transaction_count, avg(risk_score) AS avg_risk_score,
                count(*) FILTER (WHERE fraud = 1) / count(*) AS fraud_rate, median(amount) AS typical_amount
         FROM sv WHERE nameDest IS NOT NULL GROUP BY nameDest)
SELECT nameDest, 100 * (fraud_rate - 0.02) / (0.02 + 1e-10) AS fraud_rate_vs_benchmark,
  100 * (avg_risk_score - 3.5) / (3.5 + 1e-10) AS risk_vs_benchmark, 100 * (typical_amount - 5000) / (5000 + 1e-10) AS amount_vs_benchmark
FROM prof
