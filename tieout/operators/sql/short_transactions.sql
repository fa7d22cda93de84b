SELECT txn_id, leg_count FROM totals WHERE leg_count < 2
