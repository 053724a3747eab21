"""Runnable jobs. Each report function takes (spark, data folder) and returns a DataFrame."""
