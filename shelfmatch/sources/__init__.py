"""Readers for raw files and Parquet tables, and writers for job output."""
