"""Shared utilities for text operators: DataFrames, packed shuffles, tokenization and arrays."""
