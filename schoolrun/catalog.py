"""Registry of named queries and the reference SQL that defines their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

# A query takes a SparkSession and a directory of input tables. Queries that write their own tables
# or checkpoints also take ``store``, a directory where these persist between runs.
Query = Callable[..., DataFrame]

_JOB_PACKAGES = ("schoolrun.plans", "schoolrun.streaming", "schoolrun.models")
_QUERY_REGISTRY: dict[str, Query] = {}

# Queries that operate on another query's tables.
_SHARED_STORES = {
    "reprocess_rejected_times": "decode_incidents",
    "reports_from_rollup": "daily_rollup_refresh",
}


def query(function: Query) -> Query:
    """Register a query with the CLI under its function name."""
    _QUERY_REGISTRY[function.__name__] = function
    return function


def get_queries() -> dict[str, Query]:
    """Import all job modules and return the registered queries, keyed by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERY_REGISTRY.items()))


def requires_store(function: Query) -> bool:
    """Return whether a query takes a ``store`` directory to persist its tables."""
    return "store" in inspect.signature(function).parameters


def get_store_name(query_name: str) -> str:
    """Return the subdirectory of the shared store that contains a query's tables."""
    return _SHARED_STORES.get(query_name, query_name)


def load_sql_statements(*packages: str) -> dict[str, str]:
    """Load self-contained DuckDB SQL from each package's ``sql`` directory, keyed by query name."""
    views = _read_sql_files("schoolrun.operators")
    return {
        name: _prepend_views(statement, views)
        for package in packages or _JOB_PACKAGES
        for name, statement in _read_sql_files(package).items()
    }


def _read_sql_files(package: str) -> dict[str, str]:
    sql_dir = resources.files(package) / "sql"
    files = (
        sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if sql_dir.is_dir()
        else []
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def _prepend_views(statement: str, views: dict[str, str]) -> str:
    """Prepend the shared views that a statement references as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in views and name not in ctes:
                collect_ctes(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    collect_ctes(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
