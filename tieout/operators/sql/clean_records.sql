-- Valid settlement records with parsed dates, cent amounts and a defaulted currency.
SELECT record_id, txn_id,
       CAST(try_strptime(value_date, '%Y-%m-%d') AS DATE) AS value_date,
       amount AS raw_amount,
       CAST(amount_text AS DECIMAL(18, 2)) AS amount,
       status,
       CASE WHEN currency IS NULL OR currency = '' THEN 'USD' ELSE currency END AS currency,
       received_at, file_name
FROM feed_checks
WHERE NOT (missing_record_id OR missing_txn_id OR bad_value_date OR bad_amount OR bad_status)
