"""Readers and writers: files, workbooks, list pages, stored tables and SQL databases."""
