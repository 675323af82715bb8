"""Structured Streaming jobs over a landing folder of CSV files."""
