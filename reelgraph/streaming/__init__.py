"""Structured Streaming jobs over the incoming metadata feed."""
