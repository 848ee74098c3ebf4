"""Readers and writers for input data and results."""
