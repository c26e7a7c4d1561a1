"""Listening analytics, approximate sketches and model-based jobs."""
