"""Readers for landed files and feed tables, and Parquet table storage."""
