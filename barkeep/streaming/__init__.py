"""Structured Streaming jobs that apply landed pages as they arrive."""
