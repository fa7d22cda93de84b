-- Valid ledger legs with cent amounts and a defaulted currency.
SELECT entry_id, txn_id, entry_date, account, side,
       amount AS raw_amount,
       CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2)) AS amount,
       CASE WHEN currency IS NULL OR currency = '' THEN 'USD' ELSE currency END AS currency,
       posted_at, batch_id
FROM ledger_entries
WHERE entry_id IS NOT NULL AND entry_id <> ''
  AND txn_id IS NOT NULL AND txn_id <> ''
  AND entry_date IS NOT NULL
  AND account IS NOT NULL AND account <> ''
  AND side IN ('debit', 'credit')
  AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount < 1e16
