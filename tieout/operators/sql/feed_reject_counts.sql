SELECT rule, CAST(rejected_rows AS BIGINT) AS rejected_rows FROM (
  SELECT 'missing_record_id' AS rule, count_if(missing_record_id) AS rejected_rows FROM feed_checks
  UNION ALL SELECT 'missing_txn_id', count_if(missing_txn_id) FROM feed_checks
  UNION ALL SELECT 'bad_value_date', count_if(bad_value_date) FROM feed_checks
  UNION ALL SELECT 'bad_amount', count_if(bad_amount) FROM feed_checks
  UNION ALL SELECT 'bad_status', count_if(bad_status) FROM feed_checks
  UNION ALL SELECT 'ANY', count_if(missing_record_id OR missing_txn_id OR bad_value_date OR bad_amount
                                   OR bad_status) FROM feed_checks
  UNION ALL SELECT 'ALL', count(*) FROM feed_checks)
