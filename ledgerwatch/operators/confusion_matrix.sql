-- Two-by-two confusion matrix with each label row's shares.
WITH r AS (SELECT * FROM model_predictions WHERE label IS NOT NULL), g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(label, prediction)),
c AS (SELECT g.label, g.prediction, count(r.label) AS n FROM g LEFT JOIN r ON g.label = r.label AND g.prediction = r.prediction
      GROUP BY g.label, g.prediction)
SELECT label, prediction, n, coalesce(n / nullif(sum(n) OVER (PARTITION BY label), 0), 0) AS row_share FROM c
