"""Reference SQL that states what a job returns, written for DuckDB over the landed tables.

Each ``sql/<job>.sql`` file holds one query over views named after the landed tables
(``trade_flows``, ``countries``, ...).  A ``{{name}}`` marker stands for the shared
snippet ``sql/_name.sql`` (the silver table, for instance), so each file reads whole.
Tests run these queries in DuckDB and compare their rows with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_MARKER = re.compile(r"\{\{(\w+)\}\}")


@cache
def sql_for(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _MARKER.sub(lambda m: sql_for("_" + m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
