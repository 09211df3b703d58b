"""The jobs that can be run by name, found by the arguments that they require.

A *query* is a public function of the job packages that needs only ``spark`` and a ``data_dir`` of
input tables. A *report* is one that needs only ``silver``, so it can run on any lake.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse import analytics, models, plans, quality, streaming


def _discover_functions(*arguments: str) -> dict[str, Callable[..., DataFrame]]:
    def fits(member: object) -> bool:
        if not inspect.isfunction(member) or member.__name__.startswith("_"):
            return False
        parameters = inspect.signature(member).parameters.values()
        return tuple(p.name for p in parameters if p.default is p.empty) == arguments

    found = {}
    for package in (plans, quality, streaming, analytics, models):
        for entry in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(import_module(entry.name), fits)
            found |= {
                name: member
                for name, member in members
                if member.__module__ == entry.name
            }
    return found


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query, grouped by package."""
    return _discover_functions("spark", "data_dir")


def all_reports() -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Every report, grouped by package."""
    return _discover_functions("silver")
