SELECT entry_id, txn_id, entry_date, account, side, amount, currency FROM legs
