"""Batch jobs that write data: dashboard refresh, ingestion and table maintenance."""
