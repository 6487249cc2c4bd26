"""Registry of jobs and reports, with the reference SQL that defines their expected results."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

from creditforge.plans import (
    activity,
    audits,
    balances,
    borrowers,
    cleaning,
    features,
    feeds,
    jobs,
    merges,
    portfolio,
    scoring,
    training,
    yardsticks,
)
from creditforge.streaming import loans, transactions

_MODULES = (
    jobs,
    cleaning,
    feeds,
    merges,
    audits,
    borrowers,
    balances,
    activity,
    portfolio,
    features,
    training,
    scoring,
    yardsticks,
    transactions,
    loans,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for module in _MODULES for query in module.QUERIES
}


def sql_definitions() -> dict[str, str]:
    """Return a DuckDB statement over the raw tables for each query that has reference SQL.

    The statements are deliberately naive: they define the expected results that the Spark plans are
    tested against. In a ``.sql`` file, ``$name`` refers to the result of ``name.sql``.
    """
    templates = {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for package in ("creditforge.plans", "creditforge.streaming")
        for file in (files(package) / "sql").iterdir()
    }

    def resolve_ctes(name: str) -> dict[str, str]:
        dependencies = templates[name].get_identifiers()
        ctes = {
            cte: sql for dep in dependencies for cte, sql in resolve_ctes(dep).items()
        }
        return {
            **ctes,
            name: templates[name].substitute({dep: dep for dep in dependencies}),
        }

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql})" for cte, sql in resolve_ctes(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in QUERIES if name in templates}
