"""Structured Streaming jobs: the continuous load and per-feed landing statistics."""
