"""Data quality checks for source issues that would silently distort the reports."""
