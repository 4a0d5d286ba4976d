"""Entry points for every library output: ``query(spark, folder)`` runs on a folder of input tables with default settings.

Queries that write data or depend on upstream outputs run the required jobs in a new workspace under
``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, a DuckDB reference query follows the function,
and the tests compare their outputs.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's public modules, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(__path__)
        if not module.name.startswith("_")
    )
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
