"""Registry of all jobs and reports that run on a data folder, keyed by name.

A query is a public function that takes `spark` and `tables` as its first parameters and returns a
DataFrame. Queries that write tables also accept an `output` folder, which defaults to a shared
temporary folder that lasts for the run. Matching functions are registered automatically.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from tillstream import models, plans, streaming

Query = Callable[..., DataFrame]


def _discover_queries(package: ModuleType) -> Iterator[Query]:
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if is_module_function and not name.startswith("_"):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "tables",
                ]:
                    yield member


def has_output_param(query: Query) -> bool:
    """Return whether the query accepts an `output` folder for its tables and checkpoints."""
    return "output" in inspect.signature(query).parameters


QUERIES: dict[str, Query] = {
    query.__name__: query
    for package in (plans, streaming, models)
    for query in _discover_queries(package)
}
