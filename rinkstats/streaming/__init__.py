"""Structured Streaming jobs over the fetch log of statistics pages."""
