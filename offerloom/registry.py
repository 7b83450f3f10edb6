"""Registry of the jobs that can be run from the command line."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

type Job = Callable[..., DataFrame]

JOB_PACKAGES = "analytics ingest matching models plans serving similarity streaming text warehouse".split()

_JOB_REGISTRY: dict[str, Job] = {}


def job[F: Job](function: F) -> F:
    """Register a function with the signature ``(spark, data_dir, ...)`` as a job that can be run by name."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"offerloom.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))
