"""Registry of the built-in loan queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from loanlens import plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``queries`` functions by name. Each takes a session and a snapshot path."""
    return {
        name: function
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if module.name.endswith(".queries")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and not name.startswith("_")
    }
