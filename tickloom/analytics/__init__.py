"""Analytics on stored ticks. Every function takes DataFrames and returns a DataFrame."""
