"""Structured Streaming jobs over the admission message feed."""
