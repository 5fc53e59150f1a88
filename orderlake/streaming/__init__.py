"""Structured Streaming jobs: latest order status, hourly event counts, monthly revenue, landing ingest."""
