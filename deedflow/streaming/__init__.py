"""Structured Streaming jobs.

A job is a `DataStreamWriter` with no trigger or checkpoint configured, so it can run continuously
or be drained on a schedule. Every job produces the same result regardless of micro-batch boundaries
and restarts.
"""
