-- ROC points at each distinct score and the trapezoid area under them.
WITH r AS (SELECT * FROM model_predictions WHERE label IS NOT NULL), s AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM r GROUP BY score),
c AS (SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM s)
SELECT score AS threshold, CASE WHEN P > 0 AND N > 0 THEN cn / N END AS fpr, CASE WHEN P > 0 AND N > 0 THEN cp / P END AS tpr,
  CASE WHEN P > 0 AND N > 0 THEN sum((neg / N) * ((2 * cp - pos) / P) / 2) OVER () END AS auc
FROM c
