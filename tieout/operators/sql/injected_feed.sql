SELECT record_id, txn_id, value_date, amount, status, currency, label FROM recs
