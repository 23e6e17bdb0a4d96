"""Operators that turn raw documents and conversations into language-model training data."""
