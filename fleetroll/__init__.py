"""Ship-fleet enrolment analytics on Spark: ingestion, pricing, reporting and table maintenance."""

__version__ = "0.1.0"
