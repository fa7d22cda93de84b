-- Leg count, debits and credits per transaction.
SELECT txn_id, CAST(count(*) AS BIGINT) AS leg_count,
       CAST(sum(CASE WHEN side = 'debit' THEN amount ELSE 0 END) AS DECIMAL(28, 2)) AS debits,
       CAST(sum(CASE WHEN side = 'credit' THEN amount ELSE 0 END) AS DECIMAL(28, 2)) AS credits
FROM legs GROUP BY txn_id
