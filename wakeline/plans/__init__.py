"""Warehouse tables, the jobs that build and maintain them, and the queries they serve."""
