"""Structured Streaming jobs: continuous landing, balances and reconciliation."""
