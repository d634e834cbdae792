"""Queries that split, export and revise the dataset."""
