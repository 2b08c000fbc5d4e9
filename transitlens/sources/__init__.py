"""Readers and writers: declared-schema table scans, CSV, text and Parquet."""
