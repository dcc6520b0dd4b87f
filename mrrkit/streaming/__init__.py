"""Structured Streaming jobs that keep revenue tables current as files land."""
