"""Structured Streaming forms of ingest, enrichment and running reports."""
