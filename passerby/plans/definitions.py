"""Reference SQL queries for the plans, in DuckDB's dialect.

Each file in ``sql/`` is named after a plan and defines its expected result as simply as possible, ignoring
scalability. The tests compare plan output against these queries. A ``$name`` placeholder expands to the
common table expressions (CTEs) in ``sql/shared/name.sql``.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files("passerby.plans") / "sql"


def list_sql_plans() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_plan_sql(plan_name: str) -> str:
    """Load the reference query for ``plan_name``. The query expects views named after the input tables."""
    return expand_shared_ctes(
        (_SQL_DIR / f"{plan_name}.sql").read_text(encoding="utf-8")
    )


def expand_shared_ctes(sql: str) -> str:
    """Replace ``$name`` placeholders in ``sql`` with the shared CTEs."""
    shared_ctes = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in (_SQL_DIR / "shared").iterdir()
    }
    return Template(sql).substitute(shared_ctes)
