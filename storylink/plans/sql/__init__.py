"""DuckDB reference queries that define each plan's expected output over the archive tables.

The queries favor clear correctness over performance, so they use joins that the Spark jobs must
avoid. A ``-- uses: a, b`` directive on the first line includes files from ``shared`` as CTEs.
"""

from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def expected_sql(plan: str) -> str:
    """Return a plan's reference query with its dependencies inlined as CTEs."""
    shared_ctes: dict[str, str] = {}
    body = _read(_SQL_FOLDER / f"{plan}.sql", shared_ctes)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in shared_ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if cte_sql else body


def _read(path: Path, shared_ctes: dict[str, str]) -> str:
    """Return a SQL file's body, adding its required CTEs to ``shared_ctes`` in dependency order."""
    sql = path.read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    header, _, body = sql.partition("\n")
    for name in header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
        if name not in shared_ctes:
            shared_ctes[name] = _read(
                _SQL_FOLDER / "shared" / f"{name}.sql", shared_ctes
            )
    return body
