-- Five equal-frequency amount segments by rank and an IQR threshold per segment.
WITH r AS (SELECT amount, row_number() OVER (ORDER BY amount, txn_id) AS r, count(*) OVER () AS n
           FROM payments WHERE amount IS NOT NULL),
s AS (SELECT amount, CAST(greatest(0, ceil((r - 1) * 5.0 / (n - 1)) - 1) AS INTEGER) AS segment FROM r)
SELECT segment, count(*) AS n_rows, min(amount) AS min_amount, max(amount) AS max_amount,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.75) AS p75,
       quantile_cont(amount, 0.75) + 1.5 * (quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25)) AS threshold
FROM s GROUP BY segment
