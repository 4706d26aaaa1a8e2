"""End-to-end pipelines that orchestrate loads, model builds and data quality checks."""
