"""Look up query entry points and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

from brewline.plans.setup import setup_job, warehouse_catalog_publish

AREAS = ("sales", "demand", "maintenance", "reports", "gateway", "traces")
AREA_PACKAGES = tuple(f"brewline.plans.{area}" for area in AREAS)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the setup jobs and the public functions of each area's ``queries`` module, keyed by name."""
    queries = {
        "setup_job": setup_job,
        "warehouse_catalog_publish": warehouse_catalog_publish,
    }
    for package in AREA_PACKAGES:
        module = import_module(f"{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_sql_statement(package: str, name: str) -> str:
    """Load a statement from a package's ``sql`` directory, expanding ``-- include package/name`` directives."""
    sql = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"-- include ([\w.]+)/(\w+)",
        lambda match: load_sql_statement(*match.groups()),
        sql,
    )


def load_sql_statements(package: str) -> dict[str, str]:
    """Load all statements from a package's ``sql`` directory, keyed by name."""
    names = sorted(
        entry.name.removesuffix(".sql") for entry in (files(package) / "sql").iterdir()
    )
    return {name: load_sql_statement(package, name) for name in names}
