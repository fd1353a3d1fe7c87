"""Structured Streaming jobs over the request feed, the rental log and payments."""
