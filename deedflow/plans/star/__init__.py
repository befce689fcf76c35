"""Star schema models, data tests and catalog registration."""
