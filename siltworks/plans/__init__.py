"""Batch jobs, grouped by lakehouse stage.

Each module defines reusable steps over DataFrames or a ``Lake``, followed by job entry points of
the form ``job(spark, data_dir, *, ...)``. Jobs that write data accept ``lake=`` and default to a
new scratch lake. A ``.sql`` file named after a job holds the DuckDB reference query that the tests
compare its output against.
"""
