-- Each payment as a short English description.
SELECT txn_id, 'Transaction type ' || coalesce("type", 'UNKNOWN') || ' with amount ' || printf('%.2f', coalesce(amount, 0))
  || '. from account ' || coalesce(nameOrig, 'unknown') || ' to account ' || coalesce(nameDest, 'unknown')
  || '. origin balance changed from ' || printf('%.2f', coalesce(oldbalanceOrg, 0)) || ' to ' || printf('%.2f', coalesce(newbalanceOrig, 0))
  || '. destination balance changed from ' || printf('%.2f', coalesce(oldbalanceDest, 0)) || ' to ' || printf('%.2f', coalesce(newbalanceDest, 0)) AS text
FROM payments
