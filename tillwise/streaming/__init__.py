"""Continuous jobs on Structured Streaming: cleaning till exports as files land, and
keeping daily baskets up to date when late lines arrive."""
