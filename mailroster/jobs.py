"""Discovery of the built-in jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from mailroster import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return public functions in ``mailroster.plans`` whose first parameters are ``spark, data_dir``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_candidate = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs
