"""Structured Streaming jobs over the live feeds of tracker documents."""
