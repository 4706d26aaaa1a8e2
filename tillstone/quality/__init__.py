"""Data quality assertions, reconciliation and profiling for tables and landed data."""
