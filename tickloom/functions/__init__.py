"""Column expressions for time arithmetic, strict parsing and tick data."""
