"""Readers and writers for CSV downloads, named Parquet tables and ranking files."""
