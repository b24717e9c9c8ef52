-- Per batch, each quality metric strictly below its minimum.
WITH r AS (SELECT * FROM model_predictions WHERE label IS NOT NULL),
c AS (SELECT batch_id, count(*) AS sample_size, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn FROM r GROUP BY batch_id),
m AS (SELECT *, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
             coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c),
m2 AS (SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1 FROM m),
s AS (SELECT batch_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM r GROUP BY 1, 2),
cu AS (SELECT *, sum(pos) OVER (PARTITION BY batch_id ORDER BY score DESC) AS cp, sum(pos) OVER (PARTITION BY batch_id) AS P,
              sum(neg) OVER (PARTITION BY batch_id) AS N FROM s),
a AS (SELECT batch_id, CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN sum((neg / N) * ((2 * cp - pos) / P) / 2) END AS auc
      FROM cu GROUP BY batch_id),
b AS (SELECT DISTINCT batch_id FROM model_predictions),
log AS (SELECT b.batch_id, coalesce(sample_size, 0) AS sample_size, accuracy, "precision", recall, f1, auc
        FROM b LEFT JOIN m2 ON b.batch_id = m2.batch_id LEFT JOIN a ON b.batch_id = a.batch_id), l AS (UNPIVOT log ON accuracy, "precision", recall, f1, auc INTO NAME metric VALUE value),
t AS (SELECT * FROM (VALUES ('accuracy', 0.90), ('precision', 0.85), ('recall', 0.80), ('f1', 0.85), ('auc', 0.90)) AS t(metric, threshold))
SELECT batch_id, metric, value, CAST(threshold AS DOUBLE) AS threshold FROM l JOIN t USING (metric) WHERE value < threshold
