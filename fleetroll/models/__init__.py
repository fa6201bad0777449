"""Statistical models for imputing missing values and ranking sales leads and records for review."""
