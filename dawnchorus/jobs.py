"""Job discovery. A job is a public function taking ``(spark, input_dir)`` to a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from dawnchorus import plans, streaming


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "input_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                if not name.startswith("_") and _is_job(function):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
