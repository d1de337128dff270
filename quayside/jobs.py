"""Registry of the jobs that run on a data directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

AREAS = ("sources", "cleansing", "quality", "reports", "models", "plans", "streaming")


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the public functions defined in a subpackage's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"quayside.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all ``AREAS``, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
