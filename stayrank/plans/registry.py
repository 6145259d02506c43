"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stayrank.plans import (
    economics,
    logs,
    popularity,
    quality,
    recency,
    responses,
    sessions,
    streams,
    traffic,
)

JOB_MODULES = (
    logs,
    sessions,
    popularity,
    economics,
    recency,
    responses,
    traffic,
    quality,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
