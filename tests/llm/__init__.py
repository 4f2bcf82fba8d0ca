"""Corpus operator tests using reference implementations, round trips and held-out accuracy."""
