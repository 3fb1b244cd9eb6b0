"""Batch jobs. Each takes folder paths and commits its results atomically."""
