"""Readers and writers for Parquet tables, delimited files, saved models and result tables."""
