SELECT parent AS txn_id, list(txn_id ORDER BY txn_id) AS foreign_ids FROM (
  SELECT DISTINCT
         CASE WHEN contains(entry_id, '-')
              THEN left(entry_id, length(entry_id) - length(split_part(entry_id, '-', -1)) - 1)
              ELSE entry_id END AS parent,
         txn_id
  FROM legs)
WHERE txn_id <> parent
GROUP BY parent
