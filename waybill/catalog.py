"""Discover queries: public functions whose first parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("jobs", "streaming", "plans", "learning")


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package and module order."""
    queries = {}
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"waybill.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            queries |= dict(inspect.getmembers(module, _is_query))
    return queries


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
