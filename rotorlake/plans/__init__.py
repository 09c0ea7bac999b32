"""Batch jobs and reports over the fleet's tables."""
