"""Query discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import flowsift.plans
from flowsift.plans.inputs import Query

_NON_QUERY_MODULES = ("index", "inputs")


def all_queries() -> dict[str, Query]:
    """Return this package's public functions that take (spark, data_dir) first, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(flowsift.plans.__path__):
        if module_info.name in _NON_QUERY_MODULES:
            continue
        module = importlib.import_module(
            f"{flowsift.plans.__name__}.{module_info.name}"
        )
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_exported = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_exported and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries
