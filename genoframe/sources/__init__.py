"""Readers: stored tables and text formats to typed DataFrames."""
