"""Structured Streaming forms of the match landing and the live tables."""
