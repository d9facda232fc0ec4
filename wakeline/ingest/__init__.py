"""Ingestion from the raw feed, through the topic, into the raw history table."""
