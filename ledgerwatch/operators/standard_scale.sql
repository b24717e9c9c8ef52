-- Money columns standardised with the first half's mean and population std (0 replaced by 1).
WITH s AS (SELECT avg(amount) ma, nullif(stddev_pop(amount), 0) sa, avg(oldbalanceOrg) mob, nullif(stddev_pop(oldbalanceOrg), 0) sob,
                  avg(newbalanceOrig) mnb, nullif(stddev_pop(newbalanceOrig), 0) snb, avg(oldbalanceDest) mod_,
                  nullif(stddev_pop(oldbalanceDest), 0) sod, avg(newbalanceDest) mnd, nullif(stddev_pop(newbalanceDest), 0) snd
           FROM payments WHERE step < 360)
SELECT txn_id, (amount - ma) / coalesce(sa, 1) AS amount_scaled, (oldbalanceOrg - mob) / coalesce(sob, 1) AS oldbalanceOrg_scaled,
       (newbalanceOrig - mnb) / coalesce(snb, 1) AS newbalanceOrig_scaled, (oldbalanceDest - mod_) / coalesce(sod, 1) AS oldbalanceDest_scaled,
       (newbalanceDest - mnd) / coalesce(snd, 1) AS newbalanceDest_scaled
FROM payments, s
