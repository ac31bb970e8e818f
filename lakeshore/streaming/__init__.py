"""Structured Streaming jobs over the entity fetch log."""
