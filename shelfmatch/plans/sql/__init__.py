"""Plain SQL definitions of what the jobs return, in DuckDB's dialect.

Each ``<job>.sql`` states its job's result directly, without pruning or any other shortcut, and the
tests compare the two. ``_shared.sql`` holds the named relations that the definitions build on.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def build_statement(query: str, folder: Path = _SQL_DIR) -> str:
    """``query`` with the shared relations in front: these, and those of ``folder`` if it has its own."""
    shared_files = (path / "_shared.sql" for path in dict.fromkeys([_SQL_DIR, folder]))
    shared = ",\n".join(
        path.read_text(encoding="utf-8") for path in shared_files if path.exists()
    )
    return f"WITH RECURSIVE\n{shared}\nSELECT * FROM (\n{query})"


def load_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """The complete statement for each definition in ``folder``, by job name."""
    return {
        path.stem: build_statement(path.read_text(encoding="utf-8"), folder)
        for path in sorted(folder.glob("[!_]*.sql"))
    }
