"""Structured Streaming jobs over export files landing in a folder."""
