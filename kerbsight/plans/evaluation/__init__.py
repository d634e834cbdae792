"""Queries that evaluate detectors."""
