"""Registry of the predefined queries and their reference SQL, keyed by name."""

import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerframe.queries import (
    files,
    indicators,
    models,
    panel,
    rankings,
    samples,
    scoring,
    strategy,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            files,
            panel,
            indicators,
            rankings,
            samples,
            models,
            scoring,
            strategy,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_statements() -> dict[str, str]:
    """Return each query's reference SQL, if any, looked up by its uppercase name in the sibling ``_sql`` module."""
    statements = {}
    for name, query in all_queries().items():
        module_name = f"{query.__module__}_sql"
        constants = (
            vars(importlib.import_module(module_name))
            if importlib.util.find_spec(module_name)
            else {}
        )
        if name.upper() in constants:
            statements[name] = constants[name.upper()]
    return statements
