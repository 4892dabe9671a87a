"""Structured Streaming jobs.

Each ``start_*`` function takes a :class:`~logweir.workspace.Workspace` and streaming record
DataFrames, and returns the running query. Restarting with the same workspace resumes from the
checkpoint without losing or duplicating rows.
"""
