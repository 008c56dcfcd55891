"""Profiling statistics for the source data."""
