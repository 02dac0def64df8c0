"""Structured Streaming jobs over raw trip rows."""
