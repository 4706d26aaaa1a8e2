"""An e-commerce data warehouse on Spark: ingestion, models, data quality checks and reports."""

__version__ = "0.1.0"
