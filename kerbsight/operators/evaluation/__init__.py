"""Evaluate detectors against ground-truth labels.

The steps chain as ``group_scenes`` -> ``suppress`` -> ``keep_best`` -> ``match_scenes`` -> a metric, and share a single
shuffle of the prediction log.
"""
