-- Posted legs: a debit and a credit per event with a ledger side; every seventh key splits its debit.
SELECT entry_id, txn_id, day AS entry_date,
       ['1000:cash', '1100:accounts_receivable', '2000:accounts_payable', '4000:revenue',
        '5000:cost_of_goods_sold', '6000:operating_expense', '2100:customer_wallet',
        '3000:settlement_clearing'][acct + 1] AS account,
       side, CAST(CAST(cents AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount, 'USD' AS currency
FROM (
  SELECT printf('TXN-%05d', k) || '-D' AS entry_id, printf('TXN-%05d', k) AS txn_id, day, k % 8 AS acct,
         'debit' AS side, CASE WHEN k % 7 = 0 THEN c // 3 ELSE c END AS cents FROM events WHERE posts
  UNION ALL
  SELECT printf('TXN-%05d', k) || '-D2', printf('TXN-%05d', k), day, k % 8, 'debit', c - c // 3
  FROM events WHERE posts AND k % 7 = 0
  UNION ALL
  SELECT printf('TXN-%05d', k) || '-C', printf('TXN-%05d', k), day, (k % 8 + 1 + (k // 8) % 7) % 8, 'credit', c
  FROM events WHERE posts)
