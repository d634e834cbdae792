"""Queries over training runs and experiments."""
