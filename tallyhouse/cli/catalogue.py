"""Discover warehouse jobs that require only a Spark session and a source path."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

import tallyhouse

PACKAGES = (
    "analytics",
    "loads",
    "metrics",
    "models",
    "plans",
    "quality",
    "sources",
    "streaming",
)


def discover_standalone_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions taking ``(spark, source, ...)``, keyed by package-relative path."""
    jobs = {}
    for package in PACKAGES:
        search_paths = [f"{root}/{package}" for root in tallyhouse.__path__]
        for module_info in pkgutil.iter_modules(search_paths, f"{package}."):
            module = import_module(f"tallyhouse.{module_info.name}")
            for name, job in inspect.getmembers(module, inspect.isfunction):
                is_public = job.__module__ == module.__name__ and not name.startswith(
                    "_"
                )
                if is_public and list(inspect.signature(job).parameters)[:2] == [
                    "spark",
                    "source",
                ]:
                    jobs[f"{module_info.name}.{name}"] = job
    return jobs


def describe_jobs() -> str:
    """List each job's path, followed by the first line of its docstring."""
    return "\n".join(
        f"{path}\n    {job.__doc__.splitlines()[0]}"
        for path, job in discover_standalone_jobs().items()
    )
