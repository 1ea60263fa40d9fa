"""Structured Streaming jobs over the order feeds and upload files."""
