"""Data quality checks for invalid and missing readings."""
