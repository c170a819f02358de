"""Job discovery for the command-line interface."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from samefirm import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in `jobs` modules that take `spark` and `source`, keyed by name."""
    module_names = [
        module_info.name
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module_name in module_names
        if module_name.endswith(".jobs")
        for name, function in vars(import_module(module_name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module_name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
