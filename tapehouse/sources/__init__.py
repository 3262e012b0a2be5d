"""Data sources and sinks: topics, tables, the catalog and scratch storage."""
