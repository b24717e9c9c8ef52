-- Every simple directed cycle of 1 to 10 accounts, listed from its smallest account.
WITH RECURSIVE e AS (SELECT DISTINCT nameOrig AS src, nameDest AS dst FROM payments
                     WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL AND nameOrig <> nameDest),
p(s, v, path) AS (
  SELECT src, dst, [src, dst] FROM e WHERE dst > src
  UNION ALL
  SELECT p.s, e.dst, list_append(p.path, e.dst) FROM p JOIN e ON p.v = e.src
  WHERE e.dst > p.s AND NOT list_contains(p.path, e.dst) AND len(p.path) < 10)
SELECT path AS members, CAST(len(path) AS INTEGER) AS cycle_length FROM p JOIN e ON p.v = e.src AND e.dst = p.s
UNION ALL
SELECT DISTINCT [nameOrig], 1 FROM payments WHERE nameOrig = nameDest
