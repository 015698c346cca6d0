"""Structured Streaming jobs that watch a landing folder."""
