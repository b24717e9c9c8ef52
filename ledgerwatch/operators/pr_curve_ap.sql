-- Precision and recall at each distinct score and the average precision.
WITH r AS (SELECT * FROM model_predictions WHERE label IS NOT NULL), s AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM r GROUP BY score),
c AS (SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM s)
SELECT score AS threshold, cp / (cp + cn) AS "precision", CASE WHEN P > 0 THEN cp / P END AS recall,
  CASE WHEN P > 0 THEN sum((pos / P) * (cp / (cp + cn))) OVER () END AS average_precision
FROM c
