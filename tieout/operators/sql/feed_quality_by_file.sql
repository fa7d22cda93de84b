SELECT file_name, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(missing_record_id OR missing_txn_id OR bad_value_date OR bad_amount OR bad_status) AS BIGINT) AS rejected,
       CAST(count_if(missing_record_id) AS BIGINT) AS missing_record_id,
       CAST(count_if(missing_txn_id) AS BIGINT) AS missing_txn_id,
       CAST(count_if(bad_value_date) AS BIGINT) AS bad_value_date,
       CAST(count_if(bad_amount) AS BIGINT) AS bad_amount,
       CAST(count_if(bad_status) AS BIGINT) AS bad_status
FROM feed_checks GROUP BY file_name
