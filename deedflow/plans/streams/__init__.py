"""Streaming jobs that run to completion over stored tables."""
