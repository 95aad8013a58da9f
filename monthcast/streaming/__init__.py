"""Incremental maintenance of monthly counts from a growing event feed."""
