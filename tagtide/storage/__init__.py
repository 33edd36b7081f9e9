"""Parquet result tables with atomic, idempotent writes, and shared scratch space."""
