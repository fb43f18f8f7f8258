"""Job registry. A job is a public function of a ``jobs`` module: ``job(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "publishing",
    "incremental",
    "streaming",
    "maintenance",
    "quality",
    "reports",
    "matching",
    "models",
    "traces",
)


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return an area's jobs, keyed by name, in definition order."""
    module = importlib.import_module(f"tillhouse.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
