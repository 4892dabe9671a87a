"""Idempotent sinks for topics, Parquet tables and SQL databases."""
