"""Batch jobs that run the operators and write their outputs. All are safe to rerun after an interruption."""
