"""Models fitted to tick data for scoring and descriptive analysis."""
