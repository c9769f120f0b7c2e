"""Reusable DataFrame steps: each takes and returns Spark DataFrames (or a small fitted value)."""
