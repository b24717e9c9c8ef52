-- The 13 online serving features with defaults for missing values.
WITH d AS (SELECT txn_id, coalesce(amount, 0) a, coalesce("type", 'UNKNOWN') t, coalesce(oldbalanceOrg, 0) oo,
                  coalesce(newbalanceOrig, 0) no_, coalesce(oldbalanceDest, 0) od, coalesce(newbalanceDest, 0) nd
           FROM payments)
SELECT txn_id, a AS amount, t AS "type", oo AS oldbalanceOrg, no_ AS newbalanceOrig, od AS oldbalanceDest,
       nd AS newbalanceDest, no_ - oo AS balance_change_orig, nd - od AS balance_change_dest,
       CASE WHEN oo + 0.000001 <> 0 THEN a / (oo + 0.000001) END AS amount_to_balance_ratio,
       CASE WHEN no_ <> oo - a THEN 1 ELSE 0 END AS error_balance_orig,
       CASE WHEN nd <> od + a THEN 1 ELSE 0 END AS error_balance_dest,
       CASE WHEN oo = 0 THEN 1 ELSE 0 END AS orig_zero_balance, CASE WHEN od = 0 THEN 1 ELSE 0 END AS dest_zero_balance
FROM d
