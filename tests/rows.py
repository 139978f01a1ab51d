"""Small hand-built tables for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tradelens.schemas import (
    COMPANIES,
    COUNTRIES,
    DISRUPTION_SCENARIOS,
    STATEMENT_LINES,
    SUBSIDY_AWARDS,
    TRADE_FLOWS,
)

T0 = dt.datetime(2020, 1, 20, 0, 0, 0)


def trade(spark, rows):
    """Rows of (t, i, j, k, v) with q, src_file and loaded_at filled in."""
    full = []
    for n, row in enumerate(rows):
        t, i, j, k, v = row[:5]
        q = row[5] if len(row) > 5 else 1.0
        src = row[6] if len(row) > 6 else f"flows_y{t}_r1.csv"
        at = row[7] if len(row) > 7 else T0 + dt.timedelta(minutes=n)
        full.append((t, i, j, k, v, q, src, at))
    return spark.createDataFrame(full, TRADE_FLOWS)


def countries(spark, rows=None):
    rows = rows or [
        (1, "AAA", "Alpha", "North", True),
        (2, "BBB", " Beta ", "South", False),
        (3, "CCC", "Gamma", None, False),
    ]
    return spark.createDataFrame(rows, COUNTRIES)


def companies(spark, rows):
    return spark.createDataFrame(rows, COMPANIES)


def statement_lines(spark, rows):
    return spark.createDataFrame(rows, STATEMENT_LINES)


def awards(spark, rows):
    return spark.createDataFrame(rows, SUBSIDY_AWARDS)


def scenarios(spark, rows):
    return spark.createDataFrame(rows, DISRUPTION_SCENARIOS)
