"""DataFrame operators: ingest, text enrichment, reports and analytics."""
