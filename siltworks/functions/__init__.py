"""Scalar expression builders shared by the jobs.

Each helper takes Spark SQL expressions, usually column names, and returns one. They compose as
strings inside ``selectExpr``, ``where`` and ``exprs``, so a projection of hundreds of columns
needs only a few JVM calls and runs without a Python worker.
"""
