"""Structured Streaming jobs that keep the counting queries current as files land."""
