"""Workflows that load, write and refresh tables. Each is safe to interrupt and rerun."""
