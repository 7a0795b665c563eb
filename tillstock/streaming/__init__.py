"""Structured Streaming jobs over landing folders of nightly extract files."""
