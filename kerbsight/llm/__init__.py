"""Operators that turn web pages and documents into training data for language models.

Operators that add columns overwrite input columns of the same name and preserve all others.
Nothing else in the library depends on this subpackage.
"""
