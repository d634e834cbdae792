"""Queries that profile the clean table."""
