"""Reference implementations of the queries in DuckDB SQL, used by the tests to check results.

``sql/<query>.sql`` depends on CTEs in ``sql/steps``, which it declares in a comment line::

    -- uses: ledger_cells, scoped_invoices=claimed_invoices

``a=b`` overrides CTE ``a`` with ``b`` wherever ``a`` is used. A CTE with its own overrides is
resolved in a nested WITH clause, so one statement can contain two runs with different rules.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_sql_queries() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(query_name: str) -> str:
    """Load a query as a self-contained SQL statement over the source tables."""
    return prepend_ctes((_SQL_DIR / f"{query_name}.sql").read_text())


def prepend_ctes(statement: str, extra_cte_dir: Path | None = None) -> str:
    """Prepend a WITH clause with the direct and transitive dependencies of ``statement``."""
    cte_dirs = filter(None, [_SQL_DIR / "steps", extra_cte_dir])
    cte_paths = {
        path.stem: path for cte_dir in cte_dirs for path in cte_dir.glob("*.sql")
    }
    overrides = dict(
        dep.split("=") for dep in _parse_dependencies(statement) if "=" in dep
    )
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in _parse_dependencies(sql):
            if "=" not in name and name not in ctes:
                cte_sql = cte_paths[overrides.get(name, name)].read_text()
                if any("=" in dep for dep in _parse_dependencies(cte_sql)):
                    cte_sql = prepend_ctes(cte_sql, extra_cte_dir)
                else:
                    resolve_dependencies(cte_sql)
                ctes[name] = f"{name} AS MATERIALIZED (\n{cte_sql})"

    resolve_dependencies(statement)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nFROM (\n{statement})"
        if ctes
        else statement
    )


def _parse_dependencies(sql: str) -> list[str]:
    return [name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")]
