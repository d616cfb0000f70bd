"""Reference implementations of the jobs in DuckDB SQL.

The Spark jobs are optimized for scale, while these queries are written to be easy to verify. The tests
compare their results. Each query lives in a ``sql`` directory next to its job and declares its
dependencies in ``-- uses:`` lines.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def get_statement_names() -> frozenset[str]:
    """Return the names of all SQL statements, including those used only as dependencies."""
    return frozenset(_SQL_FILES)


def equivalent_sql(name: str) -> str:
    """Build a standalone query for ``name``, with dependencies as CTEs, over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
