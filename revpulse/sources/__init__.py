"""Table sources and sinks: Parquet tables, landed responses, CSV folders."""

from revpulse.sources.tables import conform, empty_table, load_table, read_tables

__all__ = ["conform", "empty_table", "load_table", "read_tables"]
