-- Box-plot statistics of amount per payment type and fraud label.
WITH r AS (SELECT "type", isFraud, amount FROM payments WHERE amount IS NOT NULL AND isFraud IS NOT NULL),
q AS (SELECT "type", isFraud, count(*) AS n, quantile_cont(amount, 0.25) AS q1, median(amount) AS median, quantile_cont(amount, 0.75) AS q3
      FROM r GROUP BY ALL)
SELECT q."type", q.isFraud, any_value(n) AS n, any_value(q1) AS q1, any_value(q.median) AS median, any_value(q3) AS q3,
  min(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, max(amount) FILTER (WHERE amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN r ON q."type" IS NOT DISTINCT FROM r."type" AND q.isFraud = r.isFraud GROUP BY q."type", q.isFraud
