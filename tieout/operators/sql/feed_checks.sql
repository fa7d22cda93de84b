-- Every settlement record with its trimmed amount text and one flag per broken rule.
SELECT *,
       record_id IS NULL OR record_id = '' AS missing_record_id,
       txn_id IS NULL OR txn_id = '' AS missing_txn_id,
       NOT coalesce(regexp_full_match(value_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_strptime(value_date, '%Y-%m-%d') IS NOT NULL, false) AS bad_value_date,
       NOT coalesce(regexp_full_match(amount_text, '[+-]?[0-9]+(\.[0-9]+)?')
                    AND NOT starts_with(amount_text, '-')
                    AND regexp_matches(amount_text, '[1-9]')
                    AND length(ltrim(split_part(ltrim(amount_text, '+-'), '.', 1), '0')) <= 16, false) AS bad_amount,
       NOT coalesce(status IN ('settled', 'pending'), false) AS bad_status
FROM (SELECT *, trim(amount, ' ' || chr(9) || chr(10) || chr(13)) AS amount_text FROM settlement_feed)
