SELECT record_id, txn_id, raw_amount, amount FROM recs
