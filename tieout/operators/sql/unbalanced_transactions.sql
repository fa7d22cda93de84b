SELECT txn_id, debits, credits FROM totals WHERE leg_count >= 2 AND abs(debits - credits) > 0.01
