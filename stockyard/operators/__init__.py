"""Reusable DataFrame operators built from Spark's own joins, aggregations, windows and exchanges."""
