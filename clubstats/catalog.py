"""Job registry built from the public functions of each area's ``jobs`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "etl",
    "admin",
    "analytics",
    "booking",
    "billing",
    "people",
    "audit",
    "access",
    "recovery",
    "streaming",
    "learning",
)

Job = Callable[..., DataFrame]


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return an area's jobs keyed by name, in definition order."""
    module = import_module(f"clubstats.{area}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
