"""Reference SQL of the queries, for DuckDB over the same tables.

Each ``sql/<query>.sql`` file holds the final statement of one query; the
shared definitions in ``sql/_common.sql`` (strict decoding of the order
feed, accepted replies, validated statuses, the report) are prepended as
common table expressions. The statements state the results independently
of the Spark code and serve as its test.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def definitions() -> str:
    """The shared definitions as an open WITH clause."""
    return "WITH " + _strip_comments((SQL_DIR / "_common.sql").read_text()).strip()


def statement(name: str) -> str:
    """The full DuckDB statement of query ``name``."""
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text()).strip()
    if body.upper().startswith("WITH "):
        return f"{definitions()},\n{body[5:]}"
    return f"{definitions()}\n{body}"
