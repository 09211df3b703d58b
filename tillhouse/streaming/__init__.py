"""Structured Streaming jobs that update the lake as uploads arrive."""
