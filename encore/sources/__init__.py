"""Readers of landed payloads, the versioned table store and the CSV archive."""
