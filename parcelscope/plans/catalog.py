"""Discover named queries and load the reference SQL that defines their results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from parcelscope.plans import (
    changes,
    customers,
    dashboard,
    delivery,
    estimates,
    evaluation,
    intake,
    marts,
    models,
    reports,
    sellers,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    dashboard,
    intake,
    marts,
    changes,
    reports,
    delivery,
    sellers,
    customers,
    estimates,
    models,
    evaluation,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Return the equivalent DuckDB statement, using the stored table names, for each query that has one.

    A file in ``sql`` can depend on other files by listing them on a line that starts with ``-- uses:``.
    """
    sql_dir = resources.files(__package__) / "sql"
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_dir.iterdir()
    }

    def resolve_dependencies(name: str) -> list[str]:
        uses_match = re.search(r"^-- uses: (.+)$", sql_by_name[name], re.MULTILINE)
        direct_deps = uses_match[1].split(", ") if uses_match else []
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in (*resolve_dependencies(direct_dep), direct_dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        name: build_statement(name)
        for name in get_named_queries()
        if name in sql_by_name
    }
