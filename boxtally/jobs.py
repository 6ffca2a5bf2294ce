"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from boxtally.plans import (
    aggregates,
    equations,
    learning,
    mappings,
    positions,
    reporting_run,
    scripts,
    steps,
)
from boxtally.streaming import jobs as streams

_MODULES = (
    equations,
    mappings,
    aggregates,
    reporting_run,
    positions,
    scripts,
    learning,
    streams,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and inspect.getfullargspec(function).args == ["spark", "data_dir"]
}
