"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each ``.sql`` file is named after its query. It reads the archive's tables as views and may use the
CTEs in ``_shared.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def with_shared_ctes(select: str) -> str:
    """Wrap a SELECT statement in a query that defines the shared CTEs."""
    shared_ctes = (SQL_FOLDER / "_shared.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{select}\n)"


def load_statements(*folders: Path) -> dict[str, str]:
    """Return the full SQL statement for each query in the given directories, keyed by name."""
    return {
        file.stem: with_shared_ctes(file.read_text(encoding="utf-8"))
        for folder in folders
        for file in sorted(folder.glob("[a-z]*.sql"))
    }
