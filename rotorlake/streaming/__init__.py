"""Incremental jobs that process all available data, stop, and resume from their checkpoints."""
