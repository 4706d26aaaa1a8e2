"""Data sources and sinks: table folders, the warehouse, JSON files, HTTP and JDBC."""
