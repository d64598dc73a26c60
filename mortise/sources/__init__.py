"""Data sources: typed tables, raw delimited text and temporary views."""
