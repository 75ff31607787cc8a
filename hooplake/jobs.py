"""Job discovery. A job is any public function whose first parameters are ``spark`` and ``data_dir``.

A job reads tables from the data directory and returns a DataFrame. Jobs that also write tables accept
a ``warehouse`` root path, and default to a temporary warehouse scoped to the application.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "audits", "quality", "marts", "streaming", "graphs", "models")


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"hooplake.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and parameters(function)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def parameters(job: Callable[..., DataFrame]) -> list[str]:
    """Return a job's parameter names, in order."""
    return list(inspect.signature(job).parameters)


def get_job_description(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
