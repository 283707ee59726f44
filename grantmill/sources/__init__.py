"""Readers and writers for release archives, TSV files and Parquet tables."""
