"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file here computes one job's result directly from the raw tables,
registered as views under their table names. The tests run both and compare.
Shared common table expressions live in ``_<name>.sqlpart`` files.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def _read(fname: str) -> str:
    with open(os.path.join(_HERE, fname), encoding="utf-8") as f:
        return f.read()


def load(name: str) -> str:
    """The SQL of one job."""
    return expand(_read(f"{name}.sql"))


def expand(sql: str) -> str:
    """``sql`` with the shared CTEs in place of ``{{launches}}``, ``{{orders}}`` and ``{{routes}}``."""
    for part in ("launches", "orders", "routes"):
        sql = sql.replace("{{" + part + "}}", _read(f"_{part}.sqlpart").rstrip())
    return sql


def load_all() -> dict[str, str]:
    out = {}
    for fname in sorted(os.listdir(_HERE)):
        if fname.endswith(".sql"):
            out[fname[:-4]] = load(fname[:-4])
    return out
