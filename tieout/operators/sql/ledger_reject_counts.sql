SELECT rule, CAST(rejected_rows AS BIGINT) AS rejected_rows FROM (
  SELECT 'missing_entry_id' AS rule, count_if(missing_entry_id) AS rejected_rows FROM ledger_checks
  UNION ALL SELECT 'missing_txn_id', count_if(missing_txn_id) FROM ledger_checks
  UNION ALL SELECT 'missing_entry_date', count_if(missing_entry_date) FROM ledger_checks
  UNION ALL SELECT 'missing_account', count_if(missing_account) FROM ledger_checks
  UNION ALL SELECT 'bad_side', count_if(bad_side) FROM ledger_checks
  UNION ALL SELECT 'bad_amount', count_if(bad_amount) FROM ledger_checks
  UNION ALL SELECT 'ANY', count_if(missing_entry_id OR missing_txn_id OR missing_entry_date OR missing_account
                                   OR bad_side OR bad_amount) FROM ledger_checks
  UNION ALL SELECT 'ALL', count(*) FROM ledger_checks)
