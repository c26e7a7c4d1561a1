"""Structured Streaming pipelines with state kept in tables."""
