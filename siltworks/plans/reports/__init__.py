"""Sales summaries for dashboards."""
