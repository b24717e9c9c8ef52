-- Each payment request split into valid typed payments and rejected ones with reasons.
WITH j AS (SELECT request_id, channel, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM payment_requests),
k AS (SELECT request_id, channel, b,
        json_type(b, '$.step') AS t_step, json_type(b, '$.amount') AS t_amount, json_type(b, '$.oldbalanceOrg') AS t_ob,
        json_type(b, '$.newbalanceOrig') AS t_nb, json_type(b, '$.oldbalanceDest') AS t_od, json_type(b, '$.newbalanceDest') AS t_nd,
        json_type(b, '$.type') AS t_type, json_type(b, '$.nameOrig') AS t_no, json_type(b, '$.nameDest') AS t_nd2,
        json_type(b, '$.sourceAccount') AS t_sa, json_type(b, '$.destinationAccount') AS t_da FROM j),
r AS (SELECT *, CASE
  WHEN b IS NULL THEN ['invalid_json']
  WHEN channel = 'api' THEN list_filter([
    CASE WHEN t_step IS NULL THEN 'missing:step' WHEN t_step NOT IN ('BIGINT', 'UBIGINT') THEN 'bad:step' END,
    CASE WHEN t_amount IS NULL THEN 'missing:amount' WHEN t_amount NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad:amount' END,
    CASE WHEN t_ob IS NULL THEN 'missing:oldbalanceOrg' WHEN t_ob NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad:oldbalanceOrg' END,
    CASE WHEN t_nb IS NULL THEN 'missing:newbalanceOrig' WHEN t_nb NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad:newbalanceOrig' END,
    CASE WHEN t_od IS NULL THEN 'missing:oldbalanceDest' WHEN t_od NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad:oldbalanceDest' END,
    CASE WHEN t_nd IS NULL THEN 'missing:newbalanceDest' WHEN t_nd NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad:newbalanceDest' END,
    CASE WHEN t_type IS NULL THEN 'missing:type' WHEN t_type <> 'VARCHAR' THEN 'bad:type' END,
    CASE WHEN t_no IS NULL THEN 'missing:nameOrig' WHEN t_no <> 'VARCHAR' THEN 'bad:nameOrig' END,
    CASE WHEN t_nd2 IS NULL THEN 'missing:nameDest' WHEN t_nd2 <> 'VARCHAR' THEN 'bad:nameDest' END], lambda x: x IS NOT NULL)
  WHEN channel = 'web' THEN list_filter([
    CASE WHEN t_sa IS NULL THEN 'missing:sourceAccount' WHEN t_sa <> 'VARCHAR' THEN 'bad:sourceAccount' END,
    CASE WHEN t_da IS NULL THEN 'missing:destinationAccount' WHEN t_da <> 'VARCHAR' THEN 'bad:destinationAccount' END,
    CASE WHEN t_type IS NULL THEN 'missing:type' WHEN t_type <> 'VARCHAR' THEN 'bad:type' END,
    CASE WHEN t_amount IS NULL THEN 'missing:amount'
         WHEN t_amount NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR CAST(b ->> '$.amount' AS DOUBLE) <= 0 THEN 'bad:amount' END],
    lambda x: x IS NOT NULL)
  ELSE ['bad:channel'] END AS reasons FROM k)
SELECT request_id, CASE WHEN len(reasons) = 0 THEN 1 ELSE 0 END AS valid, reasons,
  CASE WHEN len(reasons) = 0 THEN CASE WHEN channel = 'api' THEN b ->> '$.nameOrig' ELSE b ->> '$.sourceAccount' END END AS source_account,
  CASE WHEN len(reasons) = 0 THEN CASE WHEN channel = 'api' THEN b ->> '$.nameDest' ELSE b ->> '$.destinationAccount' END END AS destination_account,
  CASE WHEN len(reasons) = 0 THEN b ->> '$.type' END AS "type",
  CASE WHEN len(reasons) = 0 THEN CAST(b ->> '$.amount' AS DOUBLE) END AS amount,
  CASE WHEN len(reasons) = 0 AND channel = 'web' THEN coalesce(b ->> '$.currency', 'USD') END AS currency,
  CASE WHEN len(reasons) = 0 AND channel = 'api' THEN CAST(b ->> '$.step' AS INTEGER) END AS step
FROM r
