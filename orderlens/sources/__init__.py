"""Readers and writers: parquet export tables, CSV exports, quote tables and the weather service."""
