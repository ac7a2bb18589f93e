"""Structured Streaming jobs over landed baskets and returns."""
