SELECT record_id, txn_id, file_name, reasons FROM (
  SELECT record_id, txn_id, file_name,
         list_filter([CASE WHEN missing_record_id THEN 'missing_record_id' END,
                      CASE WHEN missing_txn_id THEN 'missing_txn_id' END,
                      CASE WHEN bad_value_date THEN 'bad_value_date' END,
                      CASE WHEN bad_amount THEN 'bad_amount' END,
                      CASE WHEN bad_status THEN 'bad_status' END], lambda x: x IS NOT NULL) AS reasons
  FROM feed_checks)
WHERE len(reasons) > 0
