-- Confusion counts and quality metrics of the deployed model on labelled predictions.
WITH r AS (SELECT * FROM model_predictions WHERE label IS NOT NULL), c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn FROM r),
m AS (SELECT *, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
             coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT tp, fp, tn, fn, accuracy, "precision", recall,
  coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
  coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate, coalesce(fn / nullif(fn + tp, 0), 0) AS false_negative_rate
FROM m
