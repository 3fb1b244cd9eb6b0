"""Structured Streaming jobs that keep the catalog and its monitors up to date."""
