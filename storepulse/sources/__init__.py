"""Readers and writers for the raw inputs, topics and serving tables."""
