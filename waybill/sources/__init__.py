"""Readers for raw CSV extracts and for the Parquet tables in a data directory."""
