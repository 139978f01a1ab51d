"""Raw trade to the silver table of semiconductor flows in USD, named by country.

The whole build is one narrow plan: a scan with the product filter pushed into Parquet,
a projection, and two broadcast lookups of a small country table.  Nothing shuffles
until the write, so recomputing a lost task re-reads only its own split.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.codes import (
    SEMICONDUCTOR_HEADINGS,
    classify_by_prefix,
    code_has_prefix,
    six_digit_code,
)
from tradelens.functions.money import positive_number, scale_value
from tradelens.operators.lookup import country_lookup, enrich_roles
from tradelens.schemas import SILVER_TRADE
from tradelens.sources.sinks import write_partitioned

SILVER_COLUMNS = [f.name for f in SILVER_TRADE.fields]

# Raw values are thousands of USD; silver keeps USD with two decimals.
THOUSANDS = 1000.0
USD_DIGITS = 2


def in_product_scope(rules: Mapping[str, str] = SEMICONDUCTOR_HEADINGS):
    """Predicate: the raw code's six-digit form starts with one of the rule prefixes."""
    return code_has_prefix("k", list(rules))


def usd_value():
    """The raw value converted to USD and rounded half-up to cents."""
    return scale_value("v", THOUSANDS, USD_DIGITS)


def convert_trade(raw: DataFrame, rules: Mapping[str, str] = SEMICONDUCTOR_HEADINGS) -> DataFrame:
    """Filter to the product scope, rename, convert to USD, label and drop non-positive values.

    ``v > 0`` is implied by a positive rounded value and is stated separately so that
    it reaches the Parquet scan as a pushed filter.
    """
    scoped = raw.where(in_product_scope(rules) & (F.col("v") > 0))
    hs6 = six_digit_code("k")
    converted = scoped.select(
        F.col("t").alias("year"),
        F.col("i").alias("exporter_code"),
        F.col("j").alias("importer_code"),
        hs6.alias("hs6_code"),
        usd_value().alias("trade_value_usd"),
    )
    return (converted.where(positive_number("trade_value_usd"))
                     .withColumn("semiconductor_category",
                                 classify_by_prefix("hs6_code", rules)))


def silver_candidates(raw: DataFrame, rules: Mapping[str, str] = SEMICONDUCTOR_HEADINGS) -> DataFrame:
    """Every raw row with the ten silver columns computed and ``_keep`` marking the rows
    silver keeps; for profiling silver and raw in one pass over the raw table."""
    hs6 = six_digit_code("k")
    usd = usd_value()
    keep = in_product_scope(rules) & positive_number(usd)
    converted = raw.select(
        "*",
        F.col("t").alias("year"), F.col("i").alias("exporter_code"),
        F.col("j").alias("importer_code"), hs6.alias("hs6_code"),
        usd.alias("trade_value_usd"),
        classify_by_prefix(hs6, rules).alias("semiconductor_category"),
        F.coalesce(keep, F.lit(False)).alias("_keep"),
    )
    return converted


def name_roles(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Add iso3 and trimmed name for exporter and importer; unmatched codes stay null."""
    return enrich_roles(
        fact, country_lookup(countries, ["iso3", "country_name"]), "country_code",
        roles={"exporter": "exporter_code", "importer": "importer_code"},
        columns={"iso3": "iso3", "country_name": "name"},
        proof=countries,
    )


def silver_trade(raw: DataFrame, countries: DataFrame,
                 rules: Mapping[str, str] = SEMICONDUCTOR_HEADINGS) -> DataFrame:
    """The ten-column silver table as a lazy plan; one row per passing raw row."""
    return name_roles(convert_trade(raw, rules), countries).select(*SILVER_COLUMNS)


@dataclass
class SilverBuild:
    """A written silver table and the rows each filter kept."""

    table: DataFrame
    filter_report: DataFrame


def filter_counts(raw: DataFrame, rules: Mapping[str, str] = SEMICONDUCTOR_HEADINGS) -> DataFrame:
    """Rows in and rows kept at each silver filter, as one exact aggregate over the raw
    columns the filters read (``k`` and ``v``).

    Counted by an aggregate rather than observed during the write: observed metrics can
    count a task twice when a lost executor forces its stage to run again.
    """
    in_scope = in_product_scope(rules)
    passed = in_scope & positive_number(usd_value())
    totals = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_if(in_scope).alias("scope"),
                     F.count_if(passed).alias("kept"))
    steps = F.array(
        F.struct(F.lit("product_prefix").alias("step"), F.col("rows").alias("rows_in"),
                 F.col("scope").alias("rows_kept")),
        F.struct(F.lit("positive_value").alias("step"), F.col("scope").alias("rows_in"),
                 F.col("kept").alias("rows_kept")),
    )
    return totals.select(F.explode(steps).alias("s")).select("s.step", "s.rows_in", "s.rows_kept")


def build_silver_trade(raw: DataFrame, countries: DataFrame, path: str,
                       rules: Mapping[str, str] = SEMICONDUCTOR_HEADINGS,
                       rebalance: bool = True) -> SilverBuild:
    """Build silver, write it partitioned by year (replacing every year) and return it read
    back, with the rows each filter kept (a lazy report over the raw table)."""
    write_partitioned(silver_trade(raw, countries, rules), path, ["year"], replace="all",
                      rebalance=rebalance)
    return SilverBuild(read_silver(raw.sparkSession, path), filter_counts(raw, rules))


def read_silver(spark, path: str) -> DataFrame:
    """Read a written silver table back, columns in their declared order."""
    return spark.read.schema(SILVER_TRADE).parquet(path).select(*SILVER_COLUMNS)
