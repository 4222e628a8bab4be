"""Readers of the landed tables and the Parquet sinks."""
