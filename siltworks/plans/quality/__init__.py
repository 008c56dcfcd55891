"""Load audits and data quality checks."""
