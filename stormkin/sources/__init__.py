"""Readers and writers: raw flight files, stage files, Parquet tables and stored tables."""
