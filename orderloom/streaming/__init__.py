"""Structured Streaming jobs over the order message log."""
