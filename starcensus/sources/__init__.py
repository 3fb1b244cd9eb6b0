"""Readers and writers for landed responses, catalog folders, releases and scratch tables."""
