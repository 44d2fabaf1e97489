"""Structured Streaming jobs that keep tables current as readings and lines arrive."""
