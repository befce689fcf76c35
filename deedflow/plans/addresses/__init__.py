"""Data quality of addresses as property identifiers: gaps, conflicts, history and spelling variants."""
