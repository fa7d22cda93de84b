SELECT account, CAST(sum(CASE WHEN side = 'debit' THEN amount ELSE -amount END) AS DECIMAL(28, 2)) AS net
FROM legs GROUP BY account
