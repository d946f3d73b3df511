"""Readers and writers for CSV logs, uploaded files and the Parquet warehouse."""
