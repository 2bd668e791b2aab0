"""Structured Streaming jobs that process price files as they arrive."""
