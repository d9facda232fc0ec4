"""Analytics for vessel tracks, ports, zones, encounters and traffic.

The functions take staged *reports* (one row per vessel and timestamp, with nulls for missing readings) or *fixes*
(staged reports with valid coordinates). Both can be read from the staging table.
"""
