"""Batch reports that each take DataFrames and return a single DataFrame."""
