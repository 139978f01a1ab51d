"""Incremental silver: rebuild only the years that newly landed rows touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.lookup import rows_with_keys
from tradelens.plans.silver import silver_trade
from tradelens.sources.sinks import write_partitioned


def touched_years(raw: DataFrame, since: str) -> DataFrame:
    """Distinct years (``t``) of raw rows that landed after ``since``."""
    return raw.where(F.col("loaded_at") > F.lit(since).cast("timestamp_ntz")).select("t").distinct()


def refresh_years(raw: DataFrame, countries: DataFrame, path: str, years: DataFrame) -> None:
    """Rebuild the given years of silver from all their raw rows and replace only those
    year partitions; the other years' files are left as written."""
    write_partitioned(silver_trade(rows_with_keys(raw, "t", years), countries), path, ["year"],
                      replace="touched")
