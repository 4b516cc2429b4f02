"""Registry of queries by name, with their reference SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

AREAS = (
    "audit",
    "cleaning",
    "plans",
    "costs",
    "usage",
    "service",
    "events",
    "forecast",
    "savings",
    "models",
    "streaming",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_area_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of an area's ``queries`` module. Each takes a SparkSession and a data directory."""
    module = import_module(f"rackledger.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def get_sql_definition(name: str) -> str | None:
    """Return a query's equivalent DuckDB statement over the raw tables, or None if it has no SQL equivalent.

    The statements are simple reference implementations that ignore scalability, and tests compare them with the
    Spark results. A file's ``-- uses:`` line lists its dependencies, which are prepended as CTEs.
    """
    sql_files = _find_sql_files()
    if name not in sql_files:
        return None
    ctes: dict[str, str] = {}

    def load_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    load_cte(dependency)
            ctes[cte_name] = sql

    load_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
