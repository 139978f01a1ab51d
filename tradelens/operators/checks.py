"""Data-quality check reports.

Each check is one row of ``(check, target, observed, expected, passed)``.  Scalar checks
over one table are evaluated in a single aggregate so a gate costs one pass, and
``passed`` is never null: a missing observation fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["check", "target", "observed", "expected", "passed"]


def check_row(check: str | Column, target: str | Column, observed: Column,
              expected: Column | str, passed: Column | None = None) -> Column:
    """A check result as a struct; ``passed`` defaults to ``observed == expected``."""
    exp = F.lit(expected) if isinstance(expected, str) else expected
    obs = observed.cast("string")
    ok = passed if passed is not None else (obs == exp)
    return F.struct(
        (F.lit(check) if isinstance(check, str) else check).alias("check"),
        (F.lit(target) if isinstance(target, str) else target).alias("target"),
        obs.alias("observed"),
        exp.cast("string").alias("expected"),
        F.coalesce(ok, F.lit(False)).alias("passed"),
    )


def rows_of(df: DataFrame, checks: Sequence[Column]) -> DataFrame:
    """Turn one row of check structs into one report row per check."""
    return (df.select(F.explode(F.array(*checks)).alias("c"))
              .select(*[F.col(f"c.{name}").alias(name) for name in CHECK_COLUMNS]))


def all_passed(report: DataFrame) -> bool:
    """True when every check passed (an action over the small report)."""
    return report.where(~F.col("passed")).limit(1).count() == 0


def null_count(c: str) -> Column:
    return F.count_if(F.col(c).isNull())
