"""Spark batch and streaming jobs for schemaless JSON user-activity logs."""
