"""Readers for the call record tables (Parquet) and raw call folders (JSON)."""
