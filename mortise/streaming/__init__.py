"""Joins and merges on Structured Streaming."""
