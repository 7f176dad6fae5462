"""Readers and writers: Parquet tables, CSV files and folders, stored text
objects, and message topics."""
