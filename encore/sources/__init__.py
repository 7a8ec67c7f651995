"""Readers for the raw inputs: the landed tables, JSON and CSV files, and Parquet."""
