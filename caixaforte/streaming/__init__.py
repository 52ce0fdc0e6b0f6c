"""Structured Streaming jobs: continuous landing and merging of raw files."""
