"""Readers for Parquet tables and directories of raw files."""
