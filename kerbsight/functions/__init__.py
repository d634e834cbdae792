"""Reusable SQL expression builders and executor-side array utilities.

The expression builders take and return SQL strings. This lets them nest inside SQL lambdas and sends an entire parsing
expression to the JVM in one call, whereas the ``Column`` API would make several calls per operator.
"""
