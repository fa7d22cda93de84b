-- Bank records per event following the fault buckets, labelled with the intended status.
SELECT CASE WHEN n = 1 THEN 'EXT-' || txn_id ELSE 'EXT-' || txn_id || '-' || CAST(n AS VARCHAR) END AS record_id,
       txn_id, day AS value_date, CAST(CAST(cents AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount,
       status, 'USD' AS currency, label
FROM (
  SELECT CASE WHEN posts THEN printf('TXN-%05d', k) ELSE printf('TXN-ORPHAN-%05d', k) END AS txn_id, * FROM events)
  CROSS JOIN LATERAL (
    SELECT * FROM (VALUES
      (1, 'settled', c, b < 80),
      (1, 'settled', CASE WHEN k % 2 = 0 THEN c + 100 + k % 7401 ELSE c - (100 + k % 7401) END, b BETWEEN 80 AND 85),
      (1, 'pending', c, b BETWEEN 86 AND 90),
      (1, 'settled', c, b BETWEEN 91 AND 93),
      (2, 'settled', c, b BETWEEN 91 AND 93),
      (1, 'settled', c, b BETWEEN 94 AND 97),
      (1, 'settled', c + 1, b = 99 AND e = 0),
      (1, 'settled', c + 2, b = 99 AND e = 1),
      (1, 'pending', c, b = 99 AND e = 2),
      (1, 'settled', c, b = 99 AND e = 3),
      (2, 'settled', c, b = 99 AND e = 3),
      (3, 'settled', c + 500, b = 99 AND e = 3),
      (1, 'settled', c, b = 99 AND e = 4),
      (2, 'pending', c, b = 99 AND e = 4)) v(n, status, cents, applies)
    WHERE applies)
