"""Query registry used by the CLI to look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termwatch.queries import (
    evaluation,
    extracts,
    features,
    jobs,
    models,
    outcomes,
    preparation,
    profiles,
    quality,
)

_QUERY_MODULES = (
    extracts,
    features,
    quality,
    profiles,
    preparation,
    evaluation,
    models,
    outcomes,
    jobs,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, folder: str, **options: object
) -> DataFrame:
    """Run a query by name, forwarding only the options it accepts, such as ``settings``."""
    query = QUERIES[name]
    accepted_options = options.keys() & inspect.signature(query).parameters.keys()
    return query(
        spark, folder, **{option: options[option] for option in accepted_options}
    )
