SELECT entry_id, txn_id, raw_amount, amount FROM legs
