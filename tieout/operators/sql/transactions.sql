SELECT txn_id, CAST(count(*) AS BIGINT) AS leg_count,
       CAST(sum(CASE WHEN side = 'debit' THEN amount ELSE 0 END) AS DECIMAL(28, 2)) AS value,
       list({'entry_id': entry_id, 'entry_date': entry_date, 'account': account, 'side': side,
             'amount': amount, 'currency': currency}
            ORDER BY entry_id, side, amount, account, entry_date, currency) AS legs
FROM legs GROUP BY txn_id
