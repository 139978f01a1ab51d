"""Shared steps of the jobs: reading landed tables and the lazy silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.plans.silver import read_silver, silver_trade
from tradelens.sources.tables import read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def raw_trade(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trade_flows")


# Session setting naming a published silver table that jobs read instead of raw trade.
SILVER_PATH_SETTING = "tradelens.silver.path"


def silver(spark: SparkSession, base: str) -> DataFrame:
    """The silver table the analytics jobs start from.

    When the session sets ``tradelens.silver.path`` to a silver table written by
    ``build_silver_trade``, jobs read it: a fifth of the raw rows, partitioned by year so
    year filters prune files.  Otherwise silver is derived lazily from the landed raw
    table, which always reflects the latest landing.
    """
    published = spark.conf.get(SILVER_PATH_SETTING, None)
    if published:
        return read_silver(spark, published)
    return silver_trade(raw_trade(spark, base), read_table(spark, base, "countries"))
