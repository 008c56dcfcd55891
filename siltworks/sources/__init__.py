"""Data sources and storage: input tables, databases, files and the data lake."""
