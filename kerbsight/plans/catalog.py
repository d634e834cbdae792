"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = ("extraction", "dataset", "profiling", "evaluation", "experiments", "learning")


def queries_for_topic(topic: str) -> dict[str, Callable[..., DataFrame]]:
    module = import_module(f"kerbsight.plans.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for topic in TOPICS
        for name, query in queries_for_topic(topic).items()
    }
