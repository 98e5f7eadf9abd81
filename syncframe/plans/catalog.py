"""Registry of plans by name, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from syncframe.plans import (
    buffer_audits,
    extracts,
    feedback,
    imports,
    mirror_audits,
    mirror_changes,
    mirror_links,
    mirror_updates,
    predictions,
    queues,
    service,
    streams,
    traffic,
    upkeep,
    webhooks,
)

PLAN_MODULES = (
    extracts,
    queues,
    feedback,
    webhooks,
    buffer_audits,
    mirror_updates,
    mirror_changes,
    mirror_audits,
    mirror_links,
    traffic,
    predictions,
    streams,
    service,
    upkeep,
    imports,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public functions whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def get_reference_sql() -> dict[str, str]:
    """Return the reference DuckDB queries, keyed by plan name.

    Each query defines a plan's expected output with default parameters, and serves as both
    documentation and test oracle. Only plans that do not process JSON have one.
    """
    sql_files = sorted(
        files(__package__).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
