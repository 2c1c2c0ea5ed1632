"""Data quality profiles of the raw trips and audits of the downstream tables."""
