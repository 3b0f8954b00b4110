"""Reference SQL for checking jobs: one ``<job>.sql`` file per job, written for
DuckDB over the input tables registered as views under their own names."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
