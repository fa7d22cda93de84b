SELECT entry_id, txn_id, posted_at, reasons FROM (
  SELECT entry_id, txn_id, posted_at,
         list_filter([CASE WHEN missing_entry_id THEN 'missing_entry_id' END,
                      CASE WHEN missing_txn_id THEN 'missing_txn_id' END,
                      CASE WHEN missing_entry_date THEN 'missing_entry_date' END,
                      CASE WHEN missing_account THEN 'missing_account' END,
                      CASE WHEN bad_side THEN 'bad_side' END,
                      CASE WHEN bad_amount THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM ledger_checks)
WHERE len(reasons) > 0
