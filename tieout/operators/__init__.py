"""Table operators: contracts, ledger checks, matching, reporting, posting."""
