"""Reference implementations of the jobs in plain DuckDB SQL. The tests compare each job's output with its query.

``<job>.sql`` computes that job's expected result from the raw tables, favouring clear correctness over performance.
``$name`` is a placeholder for the subquery in ``shared/name.sql``.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_query(job: str) -> str:
    """Load the reference query for ``job`` with all shared subqueries inlined."""
    return inline_subqueries((_SQL_DIR / f"{job}.sql").read_text(encoding="utf-8"))


def inline_subqueries(query: str) -> str:
    """Replace each ``$name`` placeholder in ``query`` with its shared subquery."""
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{load_query(f'shared/{match[1]}')})", query
    )
