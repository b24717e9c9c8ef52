-- Outlier marks and clamped values outside three interquartile ranges per money column.
WITH q AS (SELECT quantile_cont(amount, [0.25, 0.75]) qa, quantile_cont(oldbalanceOrg, [0.25, 0.75]) qob,
                  quantile_cont(newbalanceOrig, [0.25, 0.75]) qnb, quantile_cont(oldbalanceDest, [0.25, 0.75]) qod,
                  quantile_cont(newbalanceDest, [0.25, 0.75]) qnd FROM payments),
b AS (SELECT qa[1] - 3 * (qa[2] - qa[1]) AS la, qa[2] + 3 * (qa[2] - qa[1]) AS ha,
             qob[1] - 3 * (qob[2] - qob[1]) AS lob, qob[2] + 3 * (qob[2] - qob[1]) AS hob,
             qnb[1] - 3 * (qnb[2] - qnb[1]) AS lnb, qnb[2] + 3 * (qnb[2] - qnb[1]) AS hnb,
             qod[1] - 3 * (qod[2] - qod[1]) AS lod, qod[2] + 3 * (qod[2] - qod[1]) AS hod,
             qnd[1] - 3 * (qnd[2] - qnd[1]) AS lnd, qnd[2] + 3 * (qnd[2] - qnd[1]) AS hnd FROM q)
SELECT txn_id,
  CASE WHEN amount < la OR amount > ha THEN 1 ELSE 0 END AS amount_outlier, CASE WHEN amount < la THEN la WHEN amount > ha THEN ha ELSE amount END AS amount_capped,
  CASE WHEN oldbalanceOrg < lob OR oldbalanceOrg > hob THEN 1 ELSE 0 END AS oldbalanceOrg_outlier,
  CASE WHEN oldbalanceOrg < lob THEN lob WHEN oldbalanceOrg > hob THEN hob ELSE oldbalanceOrg END AS oldbalanceOrg_capped,
  CASE WHEN newbalanceOrig < lnb OR newbalanceOrig > hnb THEN 1 ELSE 0 END AS newbalanceOrig_outlier,
  CASE WHEN newbalanceOrig < lnb THEN lnb WHEN newbalanceOrig > hnb THEN hnb ELSE newbalanceOrig END AS newbalanceOrig_capped,
  CASE WHEN oldbalanceDest < lod OR oldbalanceDest > hod THEN 1 ELSE 0 END AS oldbalanceDest_outlier,
  CASE WHEN oldbalanceDest < lod THEN lod WHEN oldbalanceDest > hod THEN hod ELSE oldbalanceDest END AS oldbalanceDest_capped,
  CASE WHEN newbalanceDest < lnd OR newbalanceDest > hnd THEN 1 ELSE 0 END AS newbalanceDest_outlier,
  CASE WHEN newbalanceDest < lnd THEN lnd WHEN newbalanceDest > hnd THEN hnd ELSE newbalanceDest END AS newbalanceDest_capped
FROM payments, b
