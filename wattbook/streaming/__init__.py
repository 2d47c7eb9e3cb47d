"""Structured Streaming jobs over the submission feed."""
