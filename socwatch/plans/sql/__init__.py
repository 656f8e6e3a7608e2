"""DuckDB statements that state what some jobs return, used to test them.

Each ``<job>.sql`` runs over the input tables registered as views under
their own names.  ``{parsed_samples}``, ``{note_lines}`` and ``{session_walk_k4}`` /
``{session_walk_k5_gap30}`` expand to the shared common-table expressions in
``_parsed_samples.sql``, ``_note_lines.sql`` and ``_session_walk.sql`` (the
session rules stepped row by row in a recursive walk, with k = 4 and no gap
rule, or k = 5 and 30-minute parking gaps).
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read()


def _fragment(name: str) -> str:
    lines = [ln for ln in _read(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))


def statement(job: str) -> str:
    """The full SQL for ``job``."""
    sql = _read(f"{job}.sql")
    if "{parsed_samples}" in sql:
        sql = sql.replace("{parsed_samples}", _fragment("_parsed_samples.sql"))
    if "{note_lines}" in sql:
        sql = sql.replace("{note_lines}", _fragment("_note_lines.sql"))
    for tag, k, gap in (("{session_walk_k4}", 4, "NULL"), ("{session_walk_k5_gap30}", 5, "1800")):
        if tag in sql:
            walk = _fragment("_session_walk.sql").replace("{k}", str(k)).replace("{gap_seconds}", gap)
            sql = sql.replace(tag, walk)
    return sql


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
