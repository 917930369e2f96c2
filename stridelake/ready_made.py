"""Discovery of the built-in queries, each of which takes a SparkSession and a directory of landing tables."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "landing",
    "plans",
    "maintenance",
    "consent",
    "audits",
    "alignment",
    "activity",
    "models",
    "streaming",
)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def discover_queries() -> dict[str, Query]:
    """Return the query functions from each package's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"stridelake.{package}.queries")
        for package in _PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, _is_query)
    }
