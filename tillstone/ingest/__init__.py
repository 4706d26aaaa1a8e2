"""Batch ingestion: validate landed JSON, upsert it into the raw tables and write the audit log."""
