"""Preparing text collections for training language models: cleaning, deduplication, tokens."""
