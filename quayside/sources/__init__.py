"""Readers for the shop's Parquet tables and CSV feeds, and the CSV export."""
