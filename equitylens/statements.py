"""Plain SQL statements of what results contain, for checking the Spark
plans against an independent engine.

Each ``<result>.sql`` file sits beside the module that computes the result
and reads the raw tables under their own names.  Business dates are the
library's default.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Result name -> path of its SQL statement."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def sql_text(name: str) -> str:
    return sql_files()[name].read_text()
