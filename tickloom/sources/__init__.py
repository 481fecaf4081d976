"""Sources and sinks for frames and ticks."""
