"""Readers, writers and model persistence. Paths always come from the caller."""
