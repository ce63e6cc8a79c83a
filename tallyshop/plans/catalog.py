"""Registry of built-in jobs and tools, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyshop.plans import (
    audits,
    cleaning,
    customers,
    estimates,
    incremental,
    logistics,
    modelling,
    predictions,
    products,
    profiles,
    publishing,
    refresh,
    returns,
    revenue,
    saved_views,
    statistics,
    streams,
    tools,
    traffic,
)

MODULES = (
    audits,
    modelling,
    cleaning,
    profiles,
    statistics,
    estimates,
    revenue,
    returns,
    customers,
    products,
    logistics,
    traffic,
    publishing,
    saved_views,
    refresh,
    incremental,
    streams,
    predictions,
)


def collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = collect_public_functions(*MODULES)
TOOLS = collect_public_functions(tools)
