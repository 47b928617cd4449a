"""Structured Streaming jobs that load feeds and emit alerts as data arrives."""
