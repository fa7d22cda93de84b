SELECT entry_id, txn_id, strftime(entry_date, '%Y-%m-%d') AS date, account, side,
       CAST(amount AS VARCHAR) AS amount, currency
FROM legs
