"""Structured Streaming jobs over the ride topic."""
