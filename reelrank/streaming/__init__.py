"""Structured Streaming jobs over the service log."""
