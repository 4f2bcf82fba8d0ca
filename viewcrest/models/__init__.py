"""Iterative algorithms and machine learning models for page traffic and top-N rankings."""
