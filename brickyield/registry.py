"""The named queries that run over a folder of tables, and their plain-SQL statements."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE = Path(__file__).parent
_QUERY_PACKAGES = ("models", "plans", "reports", "streaming", "warehouse")
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Make a function of a session and a data folder available under its own name."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Return every named query on the listing tables, by name."""
    for name in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_PACKAGE / name)], f"{__package__}.{name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def get_reference_sql(function: Query) -> str | None:
    """Return the DuckDB statement of what a query computes, or None if it has none.

    The statement is `sql/<name>.sql` beside the query's module. It is written for clarity
    rather than speed, and may use the shared views in the package's own `sql` folder.
    """
    path = Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    return _with_shared_views(path) if path.exists() else None


def _with_shared_views(path: Path) -> str:
    statement = path.read_text(encoding="utf-8")
    views = [
        f"{view.stem} AS (\n{_with_shared_views(view)})"
        for view in sorted((_PACKAGE / "sql").glob("*.sql"))
        if re.search(rf"\b(FROM|JOIN) {view.stem}\b", statement)
    ]
    return (
        f"WITH {', '.join(views)}\nSELECT * FROM (\n{statement})\n"
        if views
        else statement
    )
