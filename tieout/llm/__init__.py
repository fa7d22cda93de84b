"""Preparing text for training language models: tokens, duplicates, leaks, toxicity, personal data, web pages."""
