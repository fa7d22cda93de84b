SELECT record_id, txn_id, value_date, amount, status, currency, received_at, file_name FROM recs
