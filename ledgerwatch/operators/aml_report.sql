-- Periodic AML figures: totals, flagged payments and amounts, large payments and their senders.
WITH lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
                 FROM model_predictions) WHERE rn = 1),
sv AS (SELECT p.*, lp.score * 10 AS risk_score, lp.prediction AS alert, coalesce(p.isFraud, 0) AS fraud
       FROM payments p JOIN lp ON p.txn_id = lp.txn_id)
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE alert = 1) AS flagged_count,
  coalesce(100.0 * count(*) FILTER (WHERE alert = 1) / nullif(count(*), 0), 0) AS flagged_pct,
  sum(amount) FILTER (WHERE alert = 1) AS flagged_amount, count(*) FILTER (WHERE amount >= 10000) AS large_count,
  count(DISTINCT nameOrig) FILTER (WHERE amount >= 10000) AS large_senders
FROM sv
