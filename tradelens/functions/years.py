"""The year dimension: event periods that frame the trade figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Event flags by year: (first year, last year or None when still in force).
YEAR_FLAGS = {
    "chips_act_passed": (2022, None),
    "covid_impact": (2020, 2021),
    "chip_shortage": (2021, 2022),
    "china_export_controls": (2023, None),
}

FIRST_YEAR = 2018
LAST_YEAR = 2026


def year_flag(year: Column | str, name: str) -> Column:
    """Whether ``year`` lies in the named period; null for a null year."""
    y = F.col(year) if isinstance(year, str) else year
    first, last = YEAR_FLAGS[name]
    return (y >= first) if last is None else y.between(first, last)


def year_dimension(spark: SparkSession, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row per year from ``first`` to ``last`` with every event flag."""
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    return years.select("year", *[year_flag("year", name).alias(name) for name in YEAR_FLAGS])
