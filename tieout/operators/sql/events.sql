-- Usable events with key k, whole cents c, fault bucket b, sub-bucket e and intended status.
SELECT k, c, b, e, day,
       NOT (b BETWEEN 94 AND 97 OR (b = 99 AND e = 2)) AS posts,
       CASE WHEN b < 80 THEN 'MATCHED' WHEN b < 86 THEN 'AMOUNT_MISMATCH' WHEN b < 91 THEN 'STUCK_UNSETTLED'
            WHEN b < 94 THEN 'DUPLICATE' WHEN b < 98 THEN 'EXCESS_CREDIT' WHEN b = 98 THEN 'STUCK_UNSETTLED'
            WHEN e = 0 THEN 'MATCHED' WHEN e = 1 THEN 'AMOUNT_MISMATCH' WHEN e = 2 THEN 'EXCESS_CREDIT'
            WHEN e = 3 THEN 'DUPLICATE' ELSE 'MATCHED' END AS label
FROM (
  SELECT o_orderkey AS k,
         CAST(CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(20, 2)) * 100 AS BIGINT) AS c,
         o_orderkey % 100 AS b, (o_orderkey // 100) % 5 AS e,
         CAST(o_orderdate AS DATE) AS day
  FROM orders WHERE o_orderkey >= 0 AND o_orderdate IS NOT NULL AND o_totalprice > 0)
