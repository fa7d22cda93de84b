SELECT check_order, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
  SELECT 1 AS check_order, 'ledger_contract' AS check_name,
         (SELECT count_if(missing_entry_id OR missing_txn_id OR missing_entry_date OR missing_account
                          OR bad_side OR bad_amount) FROM ledger_checks) AS violations
  UNION ALL SELECT 2, 'feed_contract',
         (SELECT count_if(missing_record_id OR missing_txn_id OR bad_value_date OR bad_amount OR bad_status)
          FROM feed_checks)
  UNION ALL SELECT 3, 'leg_count', (SELECT count(*) FROM totals WHERE leg_count < 2)
  UNION ALL SELECT 4, 'txn_balance', (SELECT count(*) FROM totals WHERE leg_count >= 2 AND abs(debits - credits) > 0.01)
  UNION ALL SELECT 5, 'global_balance',
         (SELECT CASE WHEN abs(coalesce(sum(debits), 0) - coalesce(sum(credits), 0)) > 0.01 THEN 1 ELSE 0 END FROM totals))
