"""Reference SQL that defines the expected query results for tests.

Each package stores its specifications in its ``sql`` directory. They run on DuckDB against views named
after the source tables, favour clear correctness over performance, and are never run on Spark.
"""

from importlib import import_module
from importlib.resources import files


def load_specification(package: str, name: str) -> str:
    """Return a package's named SQL specification with the shared definitions prepended."""
    definitions = read_sql_text("lodgestar.warehouse", "star_definitions")
    return f"{definitions}SELECT * FROM (\n{read_sql_text(package, name)})"


def list_specified_queries(package: str) -> list[str]:
    """List the functions in a package's ``queries`` module that have a SQL file of the same name.

    The other SQL files specify only part of a result, or the exact values behind an approximation.
    """
    names = (
        path.name.removesuffix(".sql") for path in (files(package) / "sql").iterdir()
    )
    return sorted(
        name for name in names if hasattr(import_module(f"{package}.queries"), name)
    )


def read_sql_text(package: str, name: str) -> str:
    """Read a package's named SQL file without the shared definitions."""
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
