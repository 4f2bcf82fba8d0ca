"""Readers for the input tables, the hourly dump files and delimited text."""
