"""Readers for raw data: Parquet feeds, landing directories, and downloaded CSV and JSON files."""
