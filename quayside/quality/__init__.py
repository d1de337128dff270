"""Data quality checks and profiles that report data issues and the effects of cleansing."""
