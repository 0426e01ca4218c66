"""Discovery of jobs that can run on a data directory with their default parameters."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetgrid import models, plans, streaming

StandardJob = Callable[[SparkSession, str], DataFrame]


def discover_standard_jobs() -> dict[str, StandardJob]:
    """Return the library functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
