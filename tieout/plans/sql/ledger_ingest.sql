SELECT entry_id, txn_id, entry_date, account, side, amount, currency, posted_at, batch_id FROM legs
