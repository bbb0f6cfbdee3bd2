"""Reusable DataFrame operators: dedup, load strategies, series windows and quality checks."""
