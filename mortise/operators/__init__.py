"""Batch operators. Each takes DataFrames of any schema and returns a DataFrame."""
