"""Sinks with atomic writes: Parquet tables, CSV publications, JDBC tables and connectors."""
