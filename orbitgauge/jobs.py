"""Discover runnable jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from orbitgauge import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and _required_parameters(function) == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        p.name
        for p in parameters
        if p.default is p.empty and p.kind is not p.VAR_KEYWORD
    ]
