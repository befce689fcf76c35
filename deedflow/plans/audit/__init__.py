"""Load monitoring based on the file audit table."""
