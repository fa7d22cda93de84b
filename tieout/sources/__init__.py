"""Readers and writers: landing tables, CSV deliveries and report files."""
