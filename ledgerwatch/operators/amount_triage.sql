-- Valid payment requests triaged by amount into a risk level and an approve or flag status.
WITH j AS (SELECT request_id, channel, workflow_id, received_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
           FROM payment_requests),
v AS (SELECT *, CAST(b ->> '$.amount' AS DOUBLE) AS amount FROM j
      WHERE b IS NOT NULL AND (
        (channel = 'api' AND json_type(b, '$.step') IN ('BIGINT', 'UBIGINT')
         AND json_type(b, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(b, '$.oldbalanceOrg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         AND json_type(b, '$.newbalanceOrig') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(b, '$.oldbalanceDest') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         AND json_type(b, '$.newbalanceDest') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(b, '$.type') = 'VARCHAR'
         AND json_type(b, '$.nameOrig') = 'VARCHAR' AND json_type(b, '$.nameDest') = 'VARCHAR')
        OR (channel = 'web' AND json_type(b, '$.sourceAccount') = 'VARCHAR' AND json_type(b, '$.destinationAccount') = 'VARCHAR'
         AND json_type(b, '$.type') = 'VARCHAR' AND json_type(b, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         AND CAST(b ->> '$.amount' AS DOUBLE) > 0))),
s AS (SELECT *, least(1, amount / 10000) AS risk_score FROM v)
SELECT request_id, workflow_id, received_at, amount, risk_score,
  CASE WHEN risk_score > 0.8 THEN 'CRITICAL' WHEN risk_score > 0.6 THEN 'HIGH' WHEN risk_score > 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
  CASE WHEN risk_score > 0.8 THEN ['amount_unusually_high'] ELSE [] END AS anomalies,
  CASE WHEN risk_score > 0.6 THEN 'FLAGGED' ELSE 'APPROVED' END AS status
FROM s
