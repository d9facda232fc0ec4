"""Column expressions for time, geography and report codes."""
