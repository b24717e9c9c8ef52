-- Account names replaced by salted SHA-256 tokens (salt 'ledgerwatch-audit', four hex digits).
SELECT txn_id, CASE WHEN nameOrig IS NOT NULL THEN 'MASKED_' || substr(sha256('ledgerwatch-audit' || nameOrig), 1, 4) END AS nameOrig,
  CASE WHEN nameDest IS NOT NULL THEN 'MASKED_' || substr(sha256('ledgerwatch-audit' || nameDest), 1, 4) END AS nameDest, amount, "type"
FROM payments
