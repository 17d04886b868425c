"""Structured Streaming jobs for incoming CSV files and the account change feed."""
