"""Reference SQL statements for validating query results on a second engine.

Each package keeps its statements, in DuckDB's dialect, in its ``sql`` folder. They favor clarity
over performance. A statement declares its dependencies on its first line, for example
``-- uses: clean_rows, call_rows``. In that list, ``x as y`` substitutes statement x for y.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def build_statement(name: str) -> str:
    """Build the named statement with its dependencies as CTEs, ready to run on the input tables."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether any package defines a statement with this name."""
    return _find_statement_path(name) is not None


def _find_statement_path(name: str) -> Path | None:
    return next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)


def _add_cte(ctes: dict[str, str], name: str, alias: str | None = None) -> None:
    if (alias or name) in ctes:
        return
    path = _find_statement_path(name)
    if path is None:
        raise KeyError(f"no SQL statement is named {name!r}")
    sql = path.read_text(encoding="utf-8")
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            _add_cte(ctes, *dependency.strip().split(" as "))
    ctes[alias or name] = sql
