"""Structured Streaming jobs over the film change files."""
