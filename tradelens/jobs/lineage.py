"""Provenance jobs over the column documentation sheet and the source registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.jobs.common import table
from tradelens.plans import lineage as lineageplans
from tradelens.schemas import FINANCIALS, SILVER_TRADE, TABLES
from tradelens.sources.tables import scan_parquet, table_path


def load_data_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """The documentation sheet cleaned: blank lines and repeats skipped, lists split."""
    return lineageplans.load_data_dictionary(table(spark, base, "data_dictionary"))


def column_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Each documented column resolved to its sources, publishers and tiers."""
    return lineageplans.column_lineage(load_data_dictionary(spark, base),
                                       table(spark, base, "source_registry"))


def unsourced_columns(spark: SparkSession, base: str) -> DataFrame:
    """Documented columns citing an unregistered source id."""
    return lineageplans.unsourced_columns(column_lineage(spark, base))


def reliability_summary(spark: SparkSession, base: str) -> DataFrame:
    """Documented columns per dataset, tier and verification status."""
    return lineageplans.reliability_summary(load_data_dictionary(spark, base))


def dictionary_drift(spark: SparkSession, base: str) -> DataFrame:
    """Where the documentation sheet and the tables' real columns and types differ."""
    real = {name: scan_parquet(spark, table_path(base, name)).schema
            for name in TABLES if name != "data_dictionary"}
    return lineageplans.dictionary_drift(
        load_data_dictionary(spark, base),
        real | {"silver_trade": SILVER_TRADE, "company_financials": FINANCIALS})
