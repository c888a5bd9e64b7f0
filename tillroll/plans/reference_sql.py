"""DuckDB statements that restate what some jobs return, used to test them.

Each ``sql/<job>.sql`` file holds the final SELECT of one job; ``sql/_layers.sql`` holds the
bronze and silver definitions they share.  The statements read the raw extracts registered as
views under their table names (``raw_products`` and so on).
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def _layers() -> str:
    lines = (_DIR / "_layers.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def available() -> list[str]:
    """Jobs with a reference statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(job: str) -> str:
    """The complete DuckDB statement for ``job``."""
    body = (_DIR / f"{job}.sql").read_text().strip().rstrip(";")
    return f"WITH {_layers()}\n{body}"
