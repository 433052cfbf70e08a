"""Registry of named queries for the CLI. Each query takes a SparkSession and a directory of input tables."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "tillroll.sources.queries",
    "tillroll.operators.queries",
    "tillroll.plans.queries",
    "tillroll.analytics.queries",
    "tillroll.streaming.queries",
    "tillroll.mining.queries",
    "tillroll.learning.queries",
    "tillroll.recipes.selecting",
    "tillroll.recipes.joining",
    "tillroll.recipes.grouping",
    "tillroll.recipes.ranking",
)


def get_module_queries(module_name: str) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(import_module(module_name)).items()
        if isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    """Return the queries from all ``QUERY_MODULES``, keyed by name."""
    return {
        name: query
        for module_name in QUERY_MODULES
        for name, query in get_module_queries(module_name).items()
    }
