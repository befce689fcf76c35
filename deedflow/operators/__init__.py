"""Generic DataFrame operators, independent of the property sales domain.

All are designed for skewed data, where a single key may account for a large fraction of the rows.
"""
