"""Readers and writers for landing files, extracts and stored tables."""
