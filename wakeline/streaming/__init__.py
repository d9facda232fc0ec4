"""Structured Streaming jobs that keep tables up to date and raise alerts.

Each `start_*` function takes a stream, the warehouse to write to and a checkpoint folder, and returns the running
query. Some results must stay exact despite late data, corrections and producer clocks that run ahead, where a
watermark would drop rows. Those jobs keep their state in a table instead and run the batch operators on it.
"""
