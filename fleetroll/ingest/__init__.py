"""Ingestion and auditing of landed CSV files, workbooks and list pages."""
