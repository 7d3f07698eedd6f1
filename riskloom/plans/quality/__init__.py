"""Data quality checks on the raw input."""
