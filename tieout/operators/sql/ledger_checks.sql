-- Every ledger leg with one flag per broken rule.
SELECT *,
       entry_id IS NULL OR entry_id = '' AS missing_entry_id,
       txn_id IS NULL OR txn_id = '' AS missing_txn_id,
       entry_date IS NULL AS missing_entry_date,
       account IS NULL OR account = '' AS missing_account,
       NOT coalesce(side IN ('debit', 'credit'), false) AS bad_side,
       NOT coalesce(amount > 0 AND amount < 1e16 AND NOT isnan(amount), false) AS bad_amount
FROM ledger_entries
