"""Readers and writers: landing rows, CSV files and bytes, Parquet layers, reports and
the SQL catalog."""
