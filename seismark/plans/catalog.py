"""Look up queries and their equivalent SQL statements by name."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the ``queries`` modules, keyed by name."""
    queries = {}
    for path in sorted(_ROOT.glob("*/queries.py")):
        module = importlib.import_module(f"{__package__}.{path.parent.name}.queries")
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and name[0] != "_"
            ):
                queries[name] = function
    return queries


def load_sql_statements() -> dict[str, str]:
    """Return the DuckDB SQL statements, keyed by query name.

    Statements assume the query's default parameters and read from views named after the captured
    tables. They can include a shared subquery from this directory with a ``${name}`` placeholder.
    """
    return {
        path.stem: expand_sql_includes(path) for path in sorted(_ROOT.glob("*/*.sql"))
    }


def expand_sql_includes(path: Path) -> str:
    """Read a SQL file and recursively inline the shared subqueries that it references."""
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: expand_sql_includes(_ROOT / f"{match[1]}.sql").strip(),
        path.read_text(),
    )
