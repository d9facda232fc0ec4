"""Data sources and sinks: input files, stored tables, streams and scratch storage."""
