"""Structured Streaming jobs that process all available data, update a warehouse table and stop."""
