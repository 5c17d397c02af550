"""Whole jobs and reports over the star: loads, checks, extracts and the report queries."""
