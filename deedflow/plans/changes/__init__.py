"""Merge staged annual and change files, and report on the resulting changes."""
