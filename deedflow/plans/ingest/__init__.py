"""Warehouse ingestion: file landing, CSV parsing and audited end-to-end loads."""
