"""Reference DuckDB SQL for independently verifying the exact-result queries.

Each `sql/<query>.sql` is a single statement over the input tables. A `$name` placeholder expands
to the subquery in `sql/shared/<name>.sql`, falling back to the query with that name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _expand_subqueries(statement: str) -> str:
    def resolve_subquery(match: re.Match) -> str:
        candidates = (
            folder / f"{match[1]}.sql" for folder in (_SQL_DIR / "shared", _SQL_DIR)
        )
        sql_file = next(candidate for candidate in candidates if candidate.is_file())
        return f"(\n{_expand_subqueries(sql_file.read_text('utf-8'))})"

    return re.sub(r"\$([a-z_]+)", resolve_subquery, statement)


def load_expected_sql() -> dict[str, str]:
    """Return the fully expanded reference SQL for each query that has it, keyed by query name."""
    return {
        entry.name.removesuffix(".sql"): _expand_subqueries(entry.read_text("utf-8"))
        for entry in sorted(_SQL_DIR.iterdir(), key=lambda entry: entry.name)
        if entry.name.endswith(".sql")
    }
