"""Structured Streaming equivalents of the batch loads.

Each ``start_*`` function takes a lake and any streaming DataFrame with the expected schema and
returns the running query. The accompanying jobs replay the stored input tables through those
functions.
"""
