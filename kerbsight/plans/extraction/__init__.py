"""Queries over the raw input files."""
