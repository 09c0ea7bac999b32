"""Skew-resistant DataFrame and table operators."""
