"""Sinks: CSV and Parquet exports, named tables and single-file indicator exports."""
