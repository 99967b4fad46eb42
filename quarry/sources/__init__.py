"""Readers for the raw inputs: parquet tables and text files."""
