SELECT txn_id, CASE WHEN leg_count < 2 THEN 'too_few_legs' ELSE 'unbalanced' END AS violation,
       leg_count, debits, credits
FROM totals WHERE leg_count < 2 OR abs(debits - credits) > 0.01
