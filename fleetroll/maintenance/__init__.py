"""Incremental updates to stored tables from uploads, exports and change records. Every job is restartable."""
