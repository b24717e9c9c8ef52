-- Accounts paying at least ten distinct receivers or paid by at least ten distinct senders.
WITH e AS (SELECT DISTINCT nameOrig AS src, nameDest AS dst FROM payments WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL),
o AS (SELECT src AS account, count(*) AS out_degree FROM e GROUP BY src),
i AS (SELECT dst AS account, count(*) AS in_degree FROM e GROUP BY dst),
j AS (SELECT coalesce(o.account, i.account) AS account, coalesce(out_degree, 0) AS out_degree, coalesce(in_degree, 0) AS in_degree
      FROM o FULL JOIN i ON o.account = i.account)
SELECT account, out_degree, in_degree, CASE WHEN out_degree >= 10 THEN 1 ELSE 0 END AS fan_out,
       CASE WHEN in_degree >= 10 THEN 1 ELSE 0 END AS fan_in
FROM j WHERE out_degree >= 10 OR in_degree >= 10
