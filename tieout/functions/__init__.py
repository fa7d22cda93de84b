"""Column expressions shared by the operators: money, dates, ids and text."""
