"""Cleansing rules for the raw tables.

A table's rules map column names to expressions over the raw row. They are applied in a single
projection, so every rule reads raw values and cleansing never triggers a shuffle.
"""
