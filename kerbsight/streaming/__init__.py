"""Structured Streaming jobs that incrementally update tables as files and predictions arrive.

Late data is never dropped unless a watermark is set, and results are independent of batching and arrival order. Each
job checkpoints to its output folder, so restarting it on the same folder neither loses nor duplicates rows.
"""
