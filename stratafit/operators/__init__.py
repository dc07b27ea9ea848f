"""Generic operators on DataFrames and column names, with no flight-specific logic."""
