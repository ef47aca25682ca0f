"""Predefined queries over a folder containing the six input tables for one run date.

Each query takes (spark, folder) and returns a DataFrame. It applies an operator or job to the
tables using the dates below, and writes any output to a new workspace in the shared folder.
Where the result can be expressed in SQL, a `<NAME>_SQL` constant next to the query holds the DuckDB
reference implementation, over views named after the tables. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

RUN_DAY = date(2025, 10, 15)
LOAD_TIME = datetime(2025, 10, 15, 12)

# The start of the day before the run, and the earliest issue date expected in the archive.
DAY_BEFORE_RUN = datetime(2025, 10, 14)
FIRST_ARCHIVED_DAY = date(2025, 10, 6)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all query functions in this package and return them keyed by name."""
    modules = pkgutil.iter_modules(__path__, f"{__name__}.")
    return {
        name: function
        for module in (
            importlib.import_module(module_info.name) for module_info in modules
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module
        and not name.startswith("_")
        and [*inspect.signature(function).parameters] == ["spark", "folder"]
    }
