"""Readers and writers: Parquet tables, delimited text and saved models."""
