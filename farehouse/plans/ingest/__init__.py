"""Ingestion jobs for delivered Parquet files, untyped records and CSV lookup files."""
