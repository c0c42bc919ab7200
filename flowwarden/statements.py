"""DuckDB reference queries that define each job's expected output, independently of its Spark plan.

The statements live in the `sql` directories next to the jobs and reference the input tables by name. A first-line
directive such as `-- uses: a, b as c` includes other statements as common table expressions (CTEs).
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("flowwarden.plans", "flowwarden.streaming")
_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _sql_files()


def load_statement(name: str) -> str:
    """Load the named statement as a single query, with its dependencies as CTEs."""
    sql_by_alias: dict[str, str] = {}
    _collect_dependencies(name, name, sql_by_alias)
    body = sql_by_alias.pop(name)
    if not sql_by_alias:
        return body
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in sql_by_alias.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _collect_dependencies(name: str, alias: str, sql_by_alias: dict[str, str]) -> None:
    sql = _sql_files()[name].read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
            tokens = dependency.split()
            _collect_dependencies(tokens[0], tokens[-1], sql_by_alias)
    sql_by_alias.setdefault(alias, sql)


def _sql_files() -> dict[str, Traversable]:
    sql_dirs = (files(package) / "sql" for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }
