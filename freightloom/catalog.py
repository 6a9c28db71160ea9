"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "kpis",
    "logistics",
    "suppliers",
    "inventory",
    "estimates",
    "models",
)


def get_public_functions(module_name: str) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for name, member in vars(import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and name[0] != "_"
    }


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs callable as ``job(spark, input_dir)``, keyed by name."""
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in get_public_functions(f"freightloom.{package}.jobs").items()
    }
