"""Registry of all plans, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playlens.plans import (
    catalog,
    clusters,
    collaborative,
    content,
    crawl,
    features,
    libraries,
    ratings,
    streams,
)

MODULES = (
    crawl,
    catalog,
    libraries,
    ratings,
    collaborative,
    features,
    content,
    clusters,
    streams,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: plan
        for module in MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
