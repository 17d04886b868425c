"""Predefined queries over a folder of subscriber tables.

Every query takes a session and the folder that holds the ``<table>.parquet`` inputs, and returns a
DataFrame. Queries that run a full job write its output to the session's scratch folder. Each
``*_sql`` module reproduces the matching module's results in DuckDB SQL as an independent check.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "audit",
    "loading",
    "features",
    "training",
    "evaluation",
    "scoring",
    "streams",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all topic modules, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
