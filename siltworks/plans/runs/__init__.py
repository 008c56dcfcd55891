"""End-to-end pipelines that load multiple sources through several lake zones in one call."""
