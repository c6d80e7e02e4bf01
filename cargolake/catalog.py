"""Catalog of jobs runnable by name: public functions that take ``(spark, source, ...)``."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

_PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "warehouse",
    "plans",
    "quality",
    "reports",
    "backoffice",
    "models",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all jobs that take a session and a source location and return a DataFrame."""
    jobs = {}
    for package in (import_module(f"cargolake.{name}") for name in _PACKAGES):
        for module_info in iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[name] = function
    return jobs


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
