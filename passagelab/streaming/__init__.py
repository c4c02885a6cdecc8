"""Structured Streaming jobs that keep collections, answers and dashboards up to date."""
