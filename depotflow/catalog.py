"""Registry of the built-in queries that the CLI can run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from depotflow.plans.centers import queries as centers
from depotflow.plans.databases import queries as databases
from depotflow.plans.items import queries as items
from depotflow.plans.landing import queries as landing
from depotflow.plans.mart import queries as mart
from depotflow.plans.quality import queries as quality
from depotflow.plans.topic import queries as topic
from depotflow.streaming import queries as streaming

# A query takes a SparkSession and the input table directory.
Query = Callable[[SparkSession, str], DataFrame]


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions by name, excluding imported ones."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Query] = public_functions(
    topic, landing, mart, databases, items, quality, centers, streaming
)
