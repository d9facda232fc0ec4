"""Data quality tests, ingest monitoring and incremental refresh audits."""
