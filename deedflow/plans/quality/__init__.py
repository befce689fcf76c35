"""Data quality checks that detect, count and quarantine invalid raw rows."""
