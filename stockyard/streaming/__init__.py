"""Structured Streaming versions of the landed-payload parse and the daily price load."""
